-- Each day of each room's lease that precedes both deletions, with all of the room's labels.
SELECT *
FROM (SELECT *, {days_between(lease_start_date, lease_end_date + 1)} AS date FROM {room_leases})
WHERE room_id IS NOT NULL AND (date >= least(room_deleted_at, property_deleted_at)) IS NOT TRUE
