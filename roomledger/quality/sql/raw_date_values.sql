SELECT 'raw_properties' AS table_name, _id AS id, column_name, raw_value
FROM raw_properties
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (lease_start_date, lease_end_date, updated_at, deleted_at))
UNION ALL
SELECT 'raw_rooms', _id, column_name, raw_value
FROM raw_rooms UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (updated_at, deleted_at))
UNION ALL
SELECT 'raw_tenancies', _id, column_name, raw_value
FROM raw_tenancies UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (check_in_date, check_out_date, updated_at))
