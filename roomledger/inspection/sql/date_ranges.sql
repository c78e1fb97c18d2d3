SELECT
    table_name, column_name,
    count(raw_value) AS filled, count(day) AS readable, min(day) AS earliest, max(day) AS latest
FROM (SELECT *, {day_of(raw_value)} AS day FROM {raw_date_values})
GROUP BY ALL
