SELECT
    id, room_id,
    greatest(check_in_date, lease_start_date) AS counted_from,
    least(check_out_date, lease_end_date + 1, room_deleted_at, property_deleted_at) AS counted_until
FROM {stays}
JOIN {room_leases} USING (room_id)
WHERE lease_start_date <= lease_end_date AND counted_from < counted_until
