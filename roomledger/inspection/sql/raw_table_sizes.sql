SELECT 'properties' AS table_name, count(*) AS row_count, count(DISTINCT _id) AS ids FROM raw_properties
UNION ALL SELECT 'rooms', count(*), count(DISTINCT _id) FROM raw_rooms
UNION ALL SELECT 'tenancies', count(*), count(DISTINCT _id) FROM raw_tenancies
