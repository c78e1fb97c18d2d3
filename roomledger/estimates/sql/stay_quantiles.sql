SELECT
    property_city,
    room_type,
    count(*) AS stays,
    quantile_disc(check_out_date - check_in_date, 0.5) AS p50_nights,
    quantile_disc(check_out_date - check_in_date, 0.9) AS p90_nights,
    quantile_disc(check_out_date - check_in_date, 0.99) AS p99_nights
FROM {stays}
JOIN {room_leases} USING (room_id)
WHERE property_name IS NOT NULL
GROUP BY property_city, room_type
