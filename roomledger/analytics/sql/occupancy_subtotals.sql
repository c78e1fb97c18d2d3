SELECT
    coalesce(city, 'all') AS property_city,
    coalesce(kind, 'all') AS room_type,
    coalesce(label, 'all') AS month_label,
    count(*) AS available_room_days,
    sum(occupied)::BIGINT AS occupied_room_days,
    sum(occupied) / count(*) AS occupancy_rate
FROM (SELECT property_city AS city, room_type AS kind, strftime(date, '%Y-%m') AS label, occupied FROM {room_days})
GROUP BY CUBE (city, kind, label)
HAVING count(*) > 0
