SELECT * FROM {room_dimension} WHERE room_updated_at BETWEEN lease_start_date AND lease_end_date
