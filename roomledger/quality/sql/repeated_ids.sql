SELECT table_name, id, count(*) AS row_count, count(DISTINCT document) AS version_count
FROM (
    SELECT 'raw_properties' AS table_name, _id AS id, to_json(raw)::TEXT AS document FROM raw_properties AS raw
    UNION ALL
    SELECT 'raw_rooms', _id, to_json(raw)::TEXT FROM raw_rooms AS raw
    UNION ALL
    SELECT 'raw_tenancies', _id, to_json(raw)::TEXT FROM raw_tenancies AS raw
)
GROUP BY table_name, id
HAVING row_count > 1
