SELECT DISTINCT tenant_id, room_id FROM {stays} WHERE tenant_id IS NOT NULL AND room_id IS NOT NULL
