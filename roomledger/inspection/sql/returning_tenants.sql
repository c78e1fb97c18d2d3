SELECT tenant_id, count(DISTINCT id) AS stays
FROM {stays}
WHERE tenant_id IS NOT NULL
GROUP BY tenant_id
HAVING stays > 1
