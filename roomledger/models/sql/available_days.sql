SELECT date, room_id, property_id, property_name FROM {lettable_days}
