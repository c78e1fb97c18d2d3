WITH judged AS (
    SELECT
        *,
        'Unreadable date: ' || [
            text FOR text IN [check_in_date, check_out_date, updated_at] IF text IS NOT NULL AND {day_of(text)} IS NULL
        ][1] AS error
    FROM raw_tenancies
)
SELECT
    _id AS id,
    room_id,
    tenant_id,
    if(error IS NULL, {day_of(check_in_date)}, NULL) AS check_in_date,
    if(error IS NULL, {day_of(check_out_date)}, NULL) AS check_out_date,
    coalesce(upper(status), 'UNKNOWN') AS status,
    if(error IS NULL, {day_of(updated_at)}, NULL) AS updated_at,
    error
FROM judged
