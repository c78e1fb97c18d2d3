WITH
    findings AS (
        SELECT table_name, problem, row_count AS found FROM {unusable_records}
        UNION ALL
        SELECT table_name, 'unreadable_' || column_name, row_count FROM {unreadable_dates}
        UNION ALL
        SELECT table_name, if(version_count = 1, 'plain_copies', 'conflicting_versions'), row_count
        FROM {repeated_ids}
    ),
    sizes AS (SELECT 'raw_' || table_name AS table_name, row_count AS table_rows FROM {raw_table_sizes})
SELECT table_name, problem, sum(found)::BIGINT AS row_count, table_rows, row_count / table_rows AS share
FROM findings
JOIN sizes USING (table_name)
GROUP BY table_name, problem, table_rows
