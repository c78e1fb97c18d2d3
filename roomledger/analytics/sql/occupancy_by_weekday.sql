SELECT
    property_city,
    year(date)::INT AS year,
    isodow(date)::INT AS weekday,
    count(*) AS available_room_days,
    sum(occupied)::BIGINT AS occupied_room_days,
    sum(occupied) / count(*) AS occupancy_rate
FROM {room_days}
GROUP BY ALL
