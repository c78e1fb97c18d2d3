WITH updates AS (
    SELECT
        log_name,
        make_timestamp(epoch_us(logged_at))::DATE AS date,
        (epoch_us(logged_at) - epoch_us({instant_of(updated_at)})) / 1e6 AS seconds,
        count(*) AS deliveries
    FROM (
        SELECT 'property_updates' AS log_name, update_id, logged_at, updated_at FROM property_updates
        UNION ALL SELECT 'room_updates', update_id, logged_at, updated_at FROM room_updates
        UNION ALL SELECT 'tenancy_updates', update_id, logged_at, updated_at FROM tenancy_updates
    )
    GROUP BY log_name, update_id, logged_at, updated_at
)
SELECT
    log_name, date, sum(deliveries)::BIGINT AS deliveries, count(*) AS updates,
    count(*) FILTER (seconds > 3600) AS late, avg(seconds) AS mean_lag_seconds, max(seconds) AS max_lag_seconds
FROM updates
GROUP BY log_name, date
