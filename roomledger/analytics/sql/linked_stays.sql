WITH RECURSIVE
    numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS stay
        FROM (SELECT DISTINCT id, tenant_id, check_in_date, check_out_date FROM {stays})
    ),
    links AS MATERIALIZED (
        SELECT unnest([a.stay, b.stay]) AS stay, unnest([b.stay, a.stay]) AS neighbour
        FROM numbered AS a
        JOIN numbered AS b ON a.tenant_id = b.tenant_id AND a.check_out_date = b.check_in_date
    ),
    reached (stay, origin) AS (
        SELECT stay, stay FROM links
        UNION
        SELECT neighbour, origin FROM reached JOIN links USING (stay) WHERE origin < neighbour
    )
SELECT
    tenant_id,
    min(id) AS first_tenancy_id,
    min(check_in_date) AS first_check_in,
    max(check_out_date) AS last_check_out,
    last_check_out - first_check_in AS nights,
    count(*) AS stays
FROM numbered
JOIN (SELECT stay, min(origin) AS chain FROM reached GROUP BY stay) USING (stay)
GROUP BY tenant_id, chain
