SELECT DISTINCT
    room_id, a.id AS tenancy_a, b.id AS tenancy_b,
    greatest(a.check_in_date, b.check_in_date) AS first_night, overlap_days
FROM {overlapping_rows staged_tenancies=merged_tenancies}
WHERE a.id < b.id AND overlap_days > 0
    AND 'CANCELLED' NOT IN (a.status, b.status)
    AND coalesce(a.update_id, b.update_id) IS NOT NULL
