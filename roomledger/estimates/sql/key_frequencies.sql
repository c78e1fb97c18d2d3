-- The exact counts that the search for heavy values estimates.
SELECT column_name, key_value, sum(count(*)) OVER (PARTITION BY column_name) AS table_rows, count(*) AS row_count
FROM (
    SELECT 'room_id' AS column_name, room_id AS key_value FROM raw_tenancies
    UNION ALL
    SELECT 'tenant_id', tenant_id FROM raw_tenancies
    UNION ALL
    SELECT 'property_id', property_id FROM raw_rooms
)
GROUP BY column_name, key_value
QUALIFY key_value IS NOT NULL
