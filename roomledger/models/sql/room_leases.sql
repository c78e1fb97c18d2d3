SELECT
    room.id AS room_id, room_number, room_type, property_id, property_name, property_city,
    room.deleted_at AS room_deleted_at, property.deleted_at AS property_deleted_at,
    lease_start_date, lease_end_date
FROM {staged_rooms} AS room
LEFT JOIN {staged_properties} AS property ON property.id = property_id
