-- A case goes on from one night to the next for as long as some stay holds both.
WITH
    nights AS (SELECT * FROM {stay_nights} WHERE room_id IS NOT NULL),
    cases AS (
        SELECT
            room_id,
            date,
            max(CASE WHEN min(check_in_date) = date THEN date END) OVER (PARTITION BY room_id ORDER BY date)
                AS first_check_in
        FROM nights
        GROUP BY room_id, date
    )
SELECT
    room_id, first_check_in, max(check_out_date) AS last_check_out,
    count(DISTINCT id) AS tenancies, min(id) AS first_tenancy_id
FROM nights
JOIN cases USING (room_id, date)
GROUP BY room_id, first_check_in
HAVING tenancies > 1
