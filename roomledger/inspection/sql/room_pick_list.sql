SELECT * FROM {room_dimension staged_rooms=undeleted_rooms}
