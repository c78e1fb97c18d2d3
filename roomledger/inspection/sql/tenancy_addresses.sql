SELECT room_id, id, tenant_id, room_number, property_name, property_city
FROM {staged_tenancies}
LEFT JOIN {room_directory} USING (room_id)
