SELECT *, coalesce(upper(raw_value), 'UNKNOWN') AS label
FROM (
    SELECT 'name' AS column_name, name AS raw_value FROM raw_properties
    UNION ALL SELECT 'city', city FROM raw_properties
    UNION ALL SELECT 'type', type FROM raw_rooms
    UNION ALL SELECT 'status', status FROM raw_tenancies
)
