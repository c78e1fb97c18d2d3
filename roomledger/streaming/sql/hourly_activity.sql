SELECT
    date_trunc('hour', coalesce(edited_at, logged)) AS hour_start,
    count(*) AS updates,
    count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (logged > edited_at + INTERVAL 3600 SECONDS) AS late
FROM {tenancy_versions}
GROUP BY hour_start
