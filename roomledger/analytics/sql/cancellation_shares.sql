SELECT
    property_name,
    count(*) AS tenancies,
    count(*) FILTER (status = 'CANCELLED') AS cancelled,
    round(cancelled / tenancies * 10000) / 10000 AS cancellation_rate
FROM {tenancy_facts}
GROUP BY property_name
