SELECT date, status, count(*) AS bookings
FROM {calendar_days}
JOIN {staged_tenancies} ON check_in_date <= date AND date < check_out_date
GROUP BY ALL
