SELECT room_id, a.id AS cancelled_id, b.id AS kept_id, overlap_days
FROM {overlapping_rows}
WHERE a.status = 'CANCELLED' AND b.status <> 'CANCELLED'
