SELECT
    room_id,
    min(date) AS first_day,
    max(date) AS last_day,
    if(occupied = 1, 'occupied', 'vacant') AS state,
    count(*) AS days
FROM (
    SELECT *, date - row_number() OVER (PARTITION BY room_id, occupied ORDER BY date)::INT AS run
    FROM {distinct_room_days}
)
GROUP BY room_id, occupied, run
