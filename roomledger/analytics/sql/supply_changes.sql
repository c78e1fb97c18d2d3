WITH
    lives AS (
        SELECT *, least(lease_end_date + 1, property_deleted_at, room_deleted_at) AS closed
        FROM {room_leases}
        WHERE lease_end_date IS NOT NULL AND lease_start_date < closed
    ),
    events AS (
        SELECT property_city, lease_start_date AS day, 0 AS cause FROM lives
        UNION ALL
        SELECT property_city, closed, list_position([lease_end_date + 1, property_deleted_at, room_deleted_at], closed)
        FROM lives
    )
SELECT
    property_city,
    date_trunc('month', day)::DATE AS month,
    count(*) FILTER (cause = 0) AS opened,
    count(*) FILTER (cause = 1) AS lease_ended,
    count(*) FILTER (cause = 2) AS property_deleted,
    count(*) FILTER (cause = 3) AS room_deleted,
    sum(sum(if(cause = 0, 1, -1))) OVER (PARTITION BY property_city ORDER BY month)::BIGINT AS open_rooms
FROM events
GROUP BY property_city, month
