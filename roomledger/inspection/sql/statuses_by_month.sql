SELECT status, date_trunc('month', check_in_date)::DATE AS month, count(*) AS tenancies
FROM {staged_tenancies}
GROUP BY ALL
