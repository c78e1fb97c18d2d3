SELECT * FROM {current_documents(raw_rooms, room_updates)}
