WITH ahead AS (
    SELECT
        room_id,
        date,
        occupied = 0 AS for_a_night,
        sum(1 - occupied) OVER (room RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAYS FOLLOWING) = 7 AS for_a_week,
        sum(1 - occupied) OVER (room RANGE BETWEEN CURRENT ROW AND INTERVAL 29 DAYS FOLLOWING) = 30 AS for_a_month
    FROM {distinct_room_days}
    WINDOW room AS (PARTITION BY room_id ORDER BY date)
)
SELECT
    property_city,
    room_type,
    date,
    count(*) AS available_rooms,
    count(*) FILTER (for_a_night) AS free_1_night,
    count(*) FILTER (for_a_week) AS free_7_nights,
    count(*) FILTER (for_a_month) AS free_30_nights
FROM (SELECT DISTINCT property_city, room_type, room_id, date FROM {lettable_days})
JOIN ahead USING (room_id, date)
GROUP BY ALL
