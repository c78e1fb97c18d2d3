SELECT column_name, label, count(DISTINCT raw_value) AS spellings, count(raw_value) AS row_count
FROM {raw_labels}
GROUP BY ALL
HAVING spellings > 1
