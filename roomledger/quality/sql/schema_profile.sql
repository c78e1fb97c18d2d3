SELECT
    export_date,
    file_name,
    entry.key AS json_key,
    CASE coalesce(json_type(entry.value), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    lower(regexp_replace(entry.key, '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS column_name,
    count(*) AS documents
FROM (SELECT export_date, file_name, unnest(map_entries(document::MAP(TEXT, JSON))) AS entry FROM {export_objects})
GROUP BY ALL
