-- The raw table $1 once the log $2 is merged into it.
WITH
    latest AS (
        SELECT *, {instant_of(updated_at)} AS version_at
        FROM $2
        QUALIFY row_number() OVER (PARTITION BY _id ORDER BY version_at DESC NULLS LAST, update_id DESC) = 1
    ),
    winners AS (
        SELECT * EXCLUDE (logged_at, version_at)
        FROM latest
        WHERE NOT EXISTS (
            FROM $1 AS raw
            WHERE raw._id = latest._id AND {instant_of(raw.updated_at)} > coalesce(version_at, '-infinity')
        )
    )
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM $1 WHERE _id NOT IN (SELECT _id FROM winners)
