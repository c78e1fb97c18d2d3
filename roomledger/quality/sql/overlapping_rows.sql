SELECT
    a.room_id, a, b,
    least(a.check_out_date, b.check_out_date) - greatest(a.check_in_date, b.check_in_date) AS overlap_days
FROM {staged_tenancies} AS a
JOIN {staged_tenancies} AS b
    ON a.room_id = b.room_id AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
WHERE a.id <> b.id
