WITH
    bookings AS (
        SELECT tenant_id, count(DISTINCT id) AS tenancies, count(DISTINCT id) FILTER (status = 'CANCELLED') AS cancelled
        FROM {staged_tenancies}
        WHERE tenant_id IS NOT NULL
        GROUP BY tenant_id
    ),
    nights AS (SELECT tenant_id, date, count(DISTINCT id) AS held FROM {stay_nights} GROUP BY tenant_id, date)
SELECT
    tenant_id, tenancies, cancelled,
    min(date) AS first_check_in,
    max(date) + 1 AS last_check_out,
    count(date) AS nights_housed,
    coalesce(max(held), 0) AS peak_tenancies
FROM bookings
LEFT JOIN nights USING (tenant_id)
GROUP BY tenant_id, tenancies, cancelled
