SELECT date, date_trunc('month', date)::DATE AS month_start, strftime(date, '%Y-%m') AS month_label
FROM (
    SELECT {days_between(first_day, last_day + 1)} AS date
    FROM (SELECT min(lease_start_date) AS first_day, max(lease_end_date) AS last_day FROM {staged_properties})
)
