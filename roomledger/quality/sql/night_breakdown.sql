WITH classed AS (
    SELECT room_id, date, CASE
        WHEN status = 'CANCELLED' THEN 'cancelled'
        WHEN (room_id IN (SELECT id FROM {staged_rooms})) IS NOT TRUE THEN 'no room'
        WHEN open.date IS NULL THEN 'unavailable'
        ELSE 'used'
    END AS class
    FROM (SELECT room_id, status, {days_between(check_in_date, check_out_date)} AS date FROM {staged_tenancies})
    LEFT JOIN (SELECT DISTINCT room_id, date FROM {available_days}) AS open USING (room_id, date)
)
SELECT
    date_trunc('month', date)::DATE AS month,
    count(*) AS booked_nights,
    count(*) FILTER (class = 'cancelled') AS cancelled_nights,
    count(*) FILTER (class = 'no room') AS no_room_nights,
    count(*) FILTER (class = 'unavailable') AS unavailable_nights,
    count(*) FILTER (class = 'used') - count(DISTINCT (room_id, date)) FILTER (class = 'used') AS overlap_nights,
    count(DISTINCT (room_id, date)) FILTER (class = 'used') AS counted_nights
FROM classed
GROUP BY month
