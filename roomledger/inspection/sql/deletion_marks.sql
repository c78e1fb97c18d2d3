SELECT 'properties' AS table_name, id, deleted_at FROM {staged_properties} WHERE is_deleted
UNION ALL SELECT 'rooms', id, deleted_at FROM {staged_rooms} WHERE is_deleted
