SELECT
    booking.update_id AS tenancy_update_id,
    room.update_id AS room_update_id,
    tenancy_id,
    room_id,
    deleted_at,
    check_out - greatest(check_in, deleted_at) AS excluded_nights
FROM {tenancy_versions} AS booking
JOIN (
    SELECT DISTINCT update_id, logged_at, _id AS room_id, {day_of(deleted_at)} AS deleted_at FROM room_updates
) AS room
    USING (room_id)
WHERE abs(epoch_us(logged) - epoch_us(logged_at)) <= epoch_us(INTERVAL 168 HOURS)
    AND NOT is_cancelled AND check_in IS NOT NULL AND deleted_at IS NOT NULL AND excluded_nights > 0
