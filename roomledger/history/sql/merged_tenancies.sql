SELECT
    _id AS id,
    room_id,
    tenant_id,
    {day_of(check_in_date)} AS check_in_date,
    {day_of(check_out_date)} AS check_out_date,
    coalesce(upper(status), 'UNKNOWN') AS status,
    {day_of(updated_at)} AS updated_at,
    update_id
FROM {current_tenancies}
