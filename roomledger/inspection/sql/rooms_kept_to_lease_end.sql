SELECT * FROM {room_leases}
WHERE lease_end_date < least(room_deleted_at, property_deleted_at, 'infinity'::DATE)
