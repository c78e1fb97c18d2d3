SELECT
    property_city,
    month,
    row_number() OVER (city ORDER BY sum(occupied) / count(*) DESC, count(*) DESC, property_name) AS place,
    property_name,
    count(*) AS available_room_days,
    sum(occupied) / count(*) AS occupancy_rate,
    sum(sum(occupied)) OVER city / sum(count(*)) OVER city AS city_rate
FROM {room_days}
GROUP BY property_city, month, property_name
WINDOW city AS (PARTITION BY property_city, month)
QUALIFY place <= 3
