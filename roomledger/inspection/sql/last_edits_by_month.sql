SELECT table_name, strftime(updated_at, '%Y-%m') AS month_label, count(*) AS row_count
FROM (
    SELECT 'properties' AS table_name, updated_at FROM {staged_properties}
    UNION ALL SELECT 'rooms', updated_at FROM {staged_rooms}
    UNION ALL SELECT 'tenancies', updated_at FROM {staged_tenancies}
)
GROUP BY ALL
