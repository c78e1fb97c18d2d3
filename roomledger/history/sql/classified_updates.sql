WITH
    versions AS (
        SELECT
            _id,
            {instant_of(updated_at)} AS edited_at,
            update_id,
            upper(status) IS NOT DISTINCT FROM 'CANCELLED' AS cancelled,
            room_id,
            {day_of(check_in_date)} AS check_in,
            {day_of(check_out_date)} AS check_out
        FROM (SELECT * FROM raw_tenancies UNION ALL BY NAME SELECT * FROM tenancy_updates)
    ),
    different AS (
        SELECT *, if(NOT cancelled AND check_in < check_out, check_out - check_in, 0) AS nights
        FROM versions
        QUALIFY 1 = row_number() OVER (
            PARTITION BY _id, edited_at, update_id
            ORDER BY cancelled DESC, room_id DESC NULLS LAST, check_in DESC NULLS LAST, check_out DESC NULLS LAST
        )
    )
SELECT
    update_id,
    _id AS tenancy_id,
    CASE
        WHEN row_number() OVER history = 1 THEN 'created'
        WHEN cancelled <> lag(cancelled) OVER history THEN if(cancelled, 'cancelled', 'reinstated')
        WHEN room_id IS DISTINCT FROM lag(room_id) OVER history THEN 'moved'
        WHEN check_in IS DISTINCT FROM lag(check_in) OVER history THEN 'rescheduled'
        WHEN check_out IS DISTINCT FROM lag(check_out) OVER history THEN 'rescheduled'
        ELSE 'other'
    END AS change,
    nights - lag(nights, 1, 0) OVER history AS nights_gained
FROM different
WINDOW history AS (PARTITION BY _id ORDER BY edited_at NULLS FIRST, update_id NULLS FIRST)
QUALIFY update_id IS NOT NULL
