-- What the sample estimates: each room id counts once, however often it is repeated.
SELECT date_trunc('month', date)::DATE AS month, count(DISTINCT room_id) AS rooms, avg(occupied) AS occupancy_rate
FROM {distinct_room_days}
GROUP BY month
