WITH
    comparisons AS (
        SELECT export_date AS later, lag(export_date) OVER (ORDER BY export_date) AS earlier
        FROM {sound_exports}
        QUALIFY earlier IS NOT NULL
    ),
    cells AS (
        SELECT DISTINCT export_date, table_name, _id AS id, column_name, value
        FROM {export_documents}
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            name, city, lease_start_date, lease_end_date, property_id, room_number, type,
            room_id, tenant_id, check_in_date, check_out_date, status, updated_at, deleted_at
        ))
        WHERE _id IS NOT NULL
    ),
    value_sets AS (
        SELECT
            later, table_name, id, column_name,
            list(value ORDER BY value) FILTER (export_date = earlier) AS old_values,
            list(value ORDER BY value) FILTER (export_date = later) AS new_values
        FROM cells
        JOIN comparisons ON export_date IN (earlier, later)
        GROUP BY ALL
    )
SELECT
    later AS export_date,
    table_name,
    id,
    CASE WHEN count(old_values) = 0 THEN 'added' WHEN count(new_values) = 0 THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', string_agg(column_name, ',' ORDER BY column_name), NULL) AS changed_columns
FROM value_sets
WHERE old_values IS DISTINCT FROM new_values
GROUP BY later, table_name, id
