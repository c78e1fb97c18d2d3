WITH
    spells AS {spell_report},
    used AS (SELECT * FROM spells WHERE state = 'occupied'),
    vacancies AS (
        SELECT gap.*, gap.days < 7 AND prior.room_id IS NOT NULL AND next.room_id IS NOT NULL AS stranded
        FROM spells AS gap
        LEFT JOIN used AS prior ON prior.room_id = gap.room_id AND prior.last_day + 1 = gap.first_day
        LEFT JOIN used AS next ON next.room_id = gap.room_id AND next.first_day - 1 = gap.last_day
        WHERE gap.state = 'vacant'
    )
SELECT
    property_city,
    room_type,
    date_trunc('month', date)::DATE AS month,
    count(*) AS vacant_room_days,
    count(*) FILTER (stranded) AS stranded_room_days,
    stranded_room_days / vacant_room_days AS stranded_share
FROM (SELECT DISTINCT property_city, room_type, room_id, date FROM {lettable_days})
JOIN vacancies USING (room_id)
WHERE date BETWEEN first_day AND last_day
GROUP BY 1, 2, 3
