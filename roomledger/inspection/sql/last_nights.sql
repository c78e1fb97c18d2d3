SELECT id, room_id, check_out_date - 1 AS last_night FROM {stays} WHERE room_id IS NOT NULL
