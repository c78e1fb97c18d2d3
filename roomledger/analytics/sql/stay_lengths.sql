SELECT
    property_name,
    year(check_in_date)::INT AS year,
    count(*) AS stays,
    avg(nights) AS mean_nights,
    median(nights) AS median_nights,
    max(nights) AS max_nights
FROM (SELECT DISTINCT id, check_in_date, check_out_date - check_in_date AS nights, property_name FROM {stay_facts})
GROUP BY ALL
