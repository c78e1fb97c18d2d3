SELECT
    tenant_id, room_id, check_in_date, check_out_date,
    count(DISTINCT id) AS tenancies, min(id) AS first_tenancy_id
FROM {stays}
WHERE tenant_id IS NOT NULL AND room_id IS NOT NULL
GROUP BY ALL
HAVING tenancies > 1
