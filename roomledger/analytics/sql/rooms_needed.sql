WITH
    open_days AS (
        SELECT *, date_trunc('month', date)::DATE AS month
        FROM (SELECT DISTINCT property_id, room_type, room_id, date FROM {lettable_days})
        JOIN {distinct_room_days} USING (room_id, date)
        QUALIFY count(*) OVER (PARTITION BY property_id, room_type, room_id, last_day(date)) = day(last_day(date))
    ),
    counted AS (SELECT *, sum(occupied) OVER (PARTITION BY property_id, room_type, date) AS that_night FROM open_days)
SELECT
    property_id,
    room_type,
    month,
    count(DISTINCT room_id) AS open_rooms,
    count(DISTINCT room_id) FILTER (occupied = 1) AS used_rooms,
    max(that_night)::BIGINT AS needed_rooms,
    used_rooms - needed_rooms AS freeable_rooms
FROM counted
GROUP BY 1, 2, 3
