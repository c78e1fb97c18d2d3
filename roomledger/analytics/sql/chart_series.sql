WITH
    monthly AS {monthly_occupancy},
    sizes AS (SELECT property_name, sum(available_room_days) AS size FROM monthly GROUP BY property_name),
    charted AS (
        SELECT *, (SELECT list(property_name ORDER BY size DESC, property_name)[:5] FROM sizes) AS names
        FROM monthly
    )
SELECT
    month,
    names[1] AS name_1, max(occupancy_rate) FILTER (property_name = names[1]) AS rate_1,
    names[2] AS name_2, max(occupancy_rate) FILTER (property_name = names[2]) AS rate_2,
    names[3] AS name_3, max(occupancy_rate) FILTER (property_name = names[3]) AS rate_3,
    names[4] AS name_4, max(occupancy_rate) FILTER (property_name = names[4]) AS rate_4,
    names[5] AS name_5, max(occupancy_rate) FILTER (property_name = names[5]) AS rate_5
FROM charted
GROUP BY month, names
