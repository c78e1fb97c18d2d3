SELECT * FROM {room_leases property_documents=current_properties room_documents=current_rooms}
