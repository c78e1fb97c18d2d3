SELECT edit.*, valid_from AS room_valid_from, property_id, room_type, deleted_at AS room_deleted_at
FROM (
    SELECT DISTINCT update_id, _id AS tenancy_id, room_id, {instant_of(updated_at)} AS edited_at
    FROM tenancy_updates
) AS edit
LEFT JOIN {room_history} AS room
    ON room.room_id = edit.room_id AND valid_from <= edited_at AND edited_at < coalesce(valid_to, 'infinity')
