SELECT DISTINCT date, room_id
FROM {stay_nights}
WHERE room_id IS NOT NULL AND date IN (SELECT date FROM {calendar_days})
