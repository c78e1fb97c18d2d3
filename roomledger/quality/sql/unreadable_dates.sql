SELECT table_name, id, column_name, raw_value, count(*) AS row_count
FROM {raw_date_values}
WHERE raw_value IS NOT NULL AND {day_of(raw_value)} IS NULL
GROUP BY ALL
