SELECT
    property_name,
    id AS property_id,
    count(*) OVER (PARTITION BY property_name) AS namesakes,
    (SELECT count(DISTINCT _id) FROM raw_rooms WHERE raw_rooms.property_id = named.id) AS rooms
FROM (SELECT DISTINCT property_name, id FROM {staged_properties}) AS named
QUALIFY namesakes > 1
