WITH attempts AS (
    SELECT
        export_date,
        (SELECT max(export_date) FROM {sound_exports} WHERE export_date <= tried.export_date) AS in_force,
        unnest(['properties', 'rooms', 'tenancies']) AS table_name
    FROM (SELECT DISTINCT export_date FROM export_lines) AS tried
)
SELECT
    attempts.export_date, in_force = attempts.export_date AS accepted, attempts.table_name,
    count(line_id) AS row_count, count(DISTINCT _id) AS ids
FROM attempts
LEFT JOIN {export_documents} AS loaded
    ON loaded.export_date = in_force AND loaded.table_name = attempts.table_name
WHERE in_force IS NOT NULL
GROUP BY ALL
