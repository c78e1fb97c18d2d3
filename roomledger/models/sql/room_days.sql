-- Each available room-day of the calendar, and whether it is occupied.
SELECT day.*, date_trunc('month', date)::DATE AS month, (held.date IS NOT NULL)::INT AS occupied
FROM {lettable_days} AS day
LEFT JOIN {occupied_days} AS held USING (room_id, date)
WHERE date IN (SELECT date FROM {calendar_days})
