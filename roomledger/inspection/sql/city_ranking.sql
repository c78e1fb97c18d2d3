SELECT
    property_city,
    count(*) AS available_room_days,
    sum(occupied)::BIGINT AS occupied_room_days,
    round(occupied_room_days / available_room_days * 10000) / 10000 AS occupancy_rate
FROM {room_days}
GROUP BY property_city
ORDER BY occupancy_rate DESC, property_city
