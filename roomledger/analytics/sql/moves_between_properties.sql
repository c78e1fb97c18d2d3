WITH steps AS (
    SELECT
        tenant_id,
        lag(property_name) OVER timeline AS from_property,
        property_name AS to_property,
        check_in_date - lag(check_out_date) OVER timeline AS gap_days
    FROM (SELECT DISTINCT tenant_id, id, check_in_date, check_out_date, property_name FROM {stay_facts})
    WHERE tenant_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY tenant_id ORDER BY check_in_date, check_out_date, id, property_name)
)
SELECT
    from_property, to_property,
    count(*) AS moves, count(DISTINCT tenant_id) AS tenants, avg(gap_days) AS mean_gap_days
FROM steps
WHERE from_property <> to_property AND gap_days >= 0
GROUP BY from_property, to_property
