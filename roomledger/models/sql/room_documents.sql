SELECT * FROM raw_rooms
