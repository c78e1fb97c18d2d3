SELECT DISTINCT date, room_id, occupied = 1 AS occupied FROM {room_days}
