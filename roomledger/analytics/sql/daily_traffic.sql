WITH events AS (
    SELECT property_name, id, room_id, unnest([check_in_date, check_out_date]) AS date, unnest([true, false]) AS arrives
    FROM {stay_facts}
)
SELECT
    property_name,
    date,
    count(DISTINCT id) FILTER (arrives) AS arrivals,
    count(DISTINCT id) FILTER (NOT arrives) AS departures,
    count(DISTINCT room_id) FILTER (arrives) + count(DISTINCT room_id) FILTER (NOT arrives) - count(DISTINCT room_id)
        AS turnovers
FROM events
GROUP BY property_name, date
