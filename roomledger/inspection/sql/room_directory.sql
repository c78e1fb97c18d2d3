SELECT room_id, room_number, property_name, property_city FROM {room_leases}
