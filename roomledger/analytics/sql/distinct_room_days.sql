SELECT DISTINCT room_id, date, occupied FROM {room_days}
