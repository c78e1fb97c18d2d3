WITH
    log AS (
        SELECT *, {instant_of(updated_at)} AS version_at, make_timestamp(epoch_us(logged_at)) AS logged
        FROM tenancy_updates
    ),
    loaded AS (SELECT *, {instant_of(updated_at)} AS version_at FROM raw_tenancies),
    mondays AS (SELECT DISTINCT date_trunc('week', logged)::DATE + 7 AS as_of FROM log),
    known AS (
        SELECT * FROM mondays JOIN log ON logged < as_of
        UNION ALL BY NAME
        SELECT *, unnest((SELECT list(as_of) FROM mondays)) AS as_of FROM loaded
    ),
    standing AS (
        SELECT as_of, room_id, status, {day_of(check_in_date)} AS first_night, {day_of(check_out_date)} AS leaves
        FROM known
        QUALIFY update_id IS NOT DISTINCT FROM first_value(update_id) OVER (
            PARTITION BY as_of, _id ORDER BY version_at DESC NULLS LAST, update_id DESC NULLS LAST
        )
    ),
    held AS (
        SELECT DISTINCT as_of, room_id, {days_between(near, far)} AS date
        FROM (SELECT *, greatest(first_night, as_of - 31) AS near, least(leaves, as_of + 190) AS far FROM standing)
        WHERE first_night < leaves AND upper(status) IS DISTINCT FROM 'CANCELLED'
    )
SELECT
    as_of,
    date_trunc('month', date)::DATE AS month,
    count(*) AS available_room_days,
    count(held.date) AS occupied_room_days,
    occupied_room_days / available_room_days AS occupancy_rate
FROM {available_days}
JOIN mondays ON date_diff('month', as_of, date) BETWEEN 0 AND 5
LEFT JOIN held USING (as_of, room_id, date)
GROUP BY as_of, month
