SELECT
    id AS tenancy_id,
    room_id,
    property_id,
    len([day FOR day IN nights IF day < lease_start_date]) AS nights_before,
    len([day FOR day IN nights IF day > lease_end_date]) AS nights_after
FROM (SELECT *, range(check_in_date, check_out_date, INTERVAL 1 DAY) AS nights FROM {stays})
JOIN {room_leases} USING (room_id)
WHERE lease_start_date <= lease_end_date AND nights_before + nights_after > 0
