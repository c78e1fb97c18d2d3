SELECT * FROM {staged_tenancies} WHERE room_id IS NOT NULL
