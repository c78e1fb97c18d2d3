SELECT
    room_id,
    count(*) AS available_days,
    sum(occupied)::BIGINT AS occupied_days,
    occupied_days / available_days AS occupancy_rate,
    max(date) FILTER (occupied = 1) AS last_occupied_night,
    coalesce(any_value(longest), 0) AS longest_vacancy_days
FROM {distinct_room_days}
LEFT JOIN (SELECT room_id, max(days) AS longest FROM {spell_report} WHERE state = 'vacant' GROUP BY room_id)
    USING (room_id)
GROUP BY room_id
