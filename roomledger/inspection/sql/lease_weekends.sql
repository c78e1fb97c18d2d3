WITH leases AS (SELECT *, row_number() OVER () AS lease FROM {sound_leases})
SELECT id, count(*) AS nights, count(*) FILTER (dayname(date) IN ('Friday', 'Saturday')) AS weekend_nights
FROM (SELECT *, {days_between(lease_start_date, lease_end_date + 1)} AS date FROM leases)
GROUP BY lease, id
