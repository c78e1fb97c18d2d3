SELECT column_name, count(*) AS row_count, count(*) FILTER (label = 'UNKNOWN') AS unknown_rows
FROM {raw_labels}
GROUP BY ALL
