SELECT
    property_name,
    month,
    whole.available_room_days AS available_all,
    whole.occupied_room_days AS occupied_all,
    coalesce(live.available_room_days, 0) AS available_live,
    coalesce(live.occupied_room_days, 0) AS occupied_live
FROM {monthly_occupancy} AS whole
LEFT JOIN {monthly_occupancy calendar_days=live_calendar_days} AS live USING (property_name, month)
WHERE available_live <> available_all
