SELECT * FROM {distinct_room_days} WHERE date <= DATE '2025-12-31'
