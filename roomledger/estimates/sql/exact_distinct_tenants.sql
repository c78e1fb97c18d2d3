SELECT
    coalesce(city, 'all') AS property_city,
    coalesce(label, 'all') AS month_label,
    count(*) AS stays,
    count(DISTINCT tenant_id) AS tenants
FROM (SELECT property_city AS city, strftime(check_in_date, '%Y-%m') AS label, tenant_id FROM {stay_facts})
WHERE tenant_id IS NOT NULL
GROUP BY CUBE (city, label)
HAVING stays > 0
