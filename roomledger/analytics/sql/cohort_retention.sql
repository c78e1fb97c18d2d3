WITH present AS (
    SELECT DISTINCT tenant_id, month_start, min(month_start) OVER (PARTITION BY tenant_id) AS cohort_month
    FROM {stay_nights}
    JOIN {calendar_days} USING (date)
    WHERE tenant_id IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month_start) AS months_since,
    count(*) AS tenants,
    first_value(tenants) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
    tenants / cohort_size AS retention
FROM present
GROUP BY cohort_month, months_since
