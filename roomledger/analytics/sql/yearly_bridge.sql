WITH
    this_year AS (
        SELECT property_city, property_id, month, sum(occupied) AS days FROM {room_days} GROUP BY ALL
    ),
    last_year AS (SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM this_year)
SELECT
    property_city,
    month,
    coalesce(sum(last_year.days), 0)::BIGINT AS year_before,
    coalesce(sum(this_year.days) FILTER (last_year.days IS NULL), 0)::BIGINT AS from_openings,
    coalesce(-sum(last_year.days) FILTER (this_year.days IS NULL), 0)::BIGINT AS from_closures,
    coalesce(sum(this_year.days - last_year.days), 0)::BIGINT AS from_continuing,
    coalesce(sum(this_year.days), 0)::BIGINT AS occupied_room_days
FROM this_year
FULL JOIN last_year USING (property_city, property_id, month)
GROUP BY ALL
