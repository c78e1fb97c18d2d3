WITH bookings AS (SELECT DISTINCT id, room_id, check_in_date, check_out_date FROM {stays})
SELECT own.*, count(*) AS clashes
FROM bookings AS own
JOIN bookings AS other
    ON own.room_id = other.room_id
    AND own.id <> other.id
    AND greatest(own.check_in_date, other.check_in_date) < least(own.check_out_date, other.check_out_date)
GROUP BY ALL
