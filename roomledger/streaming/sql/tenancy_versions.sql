SELECT DISTINCT
    update_id,
    make_timestamp(epoch_us(logged_at)) AS logged,
    _id AS tenancy_id,
    room_id,
    {day_of(check_in_date)} AS check_in,
    {day_of(check_out_date)} AS check_out,
    upper(status) IS NOT DISTINCT FROM 'CANCELLED' AS is_cancelled,
    {day_of(updated_at)} AS edited_on,
    {instant_of(updated_at)} AS edited_at
FROM tenancy_updates
