SELECT * FROM {staged_rooms} WHERE NOT is_deleted
