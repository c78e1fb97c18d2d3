SELECT
    table_name,
    column_name,
    CASE
        WHEN raw_value IS NULL THEN 'null'
        WHEN {day_of(raw_value)} IS NULL THEN 'other'
        WHEN contains(raw_value, 'T') THEN 'iso'
        WHEN contains(raw_value, ' ') THEN 'space'
        ELSE 'date'
    END AS date_format,
    count(*) AS row_count
FROM {raw_date_values}
GROUP BY ALL
