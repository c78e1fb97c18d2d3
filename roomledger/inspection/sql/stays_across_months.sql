SELECT
    date_trunc('month', check_in_date)::DATE AS first_month,
    date_trunc('month', check_out_date - 1)::DATE AS last_month,
    count(*) AS stays
FROM {stays}
GROUP BY ALL
