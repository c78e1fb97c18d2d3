WITH crowded AS (
    SELECT room_id, date, count(DISTINCT id) AS tenancies
    FROM {stay_nights}
    WHERE room_id IS NOT NULL
    GROUP BY room_id, date
    HAVING tenancies > 1
)
SELECT room_id, min(date) AS first_night, max(date) AS last_night, count(*) AS nights, max(tenancies) AS peak_tenancies
FROM (SELECT *, date - row_number() OVER (PARTITION BY room_id ORDER BY date)::INT AS run FROM crowded)
GROUP BY room_id, run
