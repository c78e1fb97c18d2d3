SELECT
    id, tenant_id, check_in_date, check_out_date, status, updated_at, room_id, room_updated_at,
    coalesce(property_name, 'UNKNOWN') AS property_name,
    coalesce(property_city, 'UNKNOWN') AS property_city
FROM {staged_tenancies}
LEFT JOIN {room_dimension} USING (room_id)
