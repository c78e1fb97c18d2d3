SELECT 'rooms' AS table_name, _id AS id, property_id AS parent_id FROM raw_rooms
UNION ALL SELECT 'tenancies', _id, room_id FROM raw_tenancies
