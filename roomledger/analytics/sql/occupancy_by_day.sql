SELECT
    property_name,
    date,
    count(*) AS available_rooms,
    sum(occupied)::BIGINT AS occupied_rooms,
    occupied_rooms / available_rooms AS occupancy_rate,
    sum(occupied_rooms) OVER four_weeks / sum(available_rooms) OVER four_weeks AS rate_28d
FROM {room_days}
GROUP BY property_name, date
WINDOW four_weeks AS (PARTITION BY property_name ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
