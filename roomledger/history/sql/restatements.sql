SELECT
    property_name,
    month,
    CASE WHEN old.month IS NULL THEN 'added' WHEN new.month IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    coalesce(old.available_room_days, 0) AS available_before,
    coalesce(old.occupied_room_days, 0) AS occupied_before,
    coalesce(new.available_room_days, 0) AS available_after,
    coalesce(new.occupied_room_days, 0) AS occupied_after
FROM {monthly_occupancy} AS old
FULL JOIN {merged_monthly_occupancy} AS new USING (property_name, month)
WHERE available_before <> available_after OR occupied_before <> occupied_after
