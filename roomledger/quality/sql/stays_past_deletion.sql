SELECT
    id AS tenancy_id,
    room_id,
    least(room_deleted_at, property_deleted_at) AS cutoff_date,
    check_out_date - greatest(check_in_date, cutoff_date) AS excluded_nights
FROM {stays}
JOIN {room_leases} USING (room_id)
WHERE cutoff_date IS NOT NULL AND excluded_nights > 0
