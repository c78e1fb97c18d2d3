SELECT
    room.id AS room_id, room.updated_at AS room_updated_at, room_number, room_type,
    property_id, property_name, property_city, property.updated_at AS property_updated_at,
    lease_start_date, lease_end_date
FROM {staged_rooms} AS room
LEFT JOIN {staged_properties} AS property ON property.id = property_id
