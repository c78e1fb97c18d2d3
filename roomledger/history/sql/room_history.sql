WITH
    versions AS (
        SELECT
            _id AS room_id,
            {instant_of(updated_at)} AS valid_from,
            update_id,
            property_id,
            room_number,
            coalesce(upper(type), 'UNKNOWN') AS room_type,
            {day_of(deleted_at)} AS deleted_at
        FROM (SELECT * FROM raw_rooms UNION ALL BY NAME SELECT * FROM room_updates)
    ),
    per_instant AS (
        SELECT *, to_json([property_id, room_number, room_type, deleted_at::TEXT])::TEXT AS state
        FROM versions
        WHERE valid_from IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY room_id, valid_from
            ORDER BY
                update_id DESC NULLS LAST, property_id DESC NULLS LAST, room_number DESC NULLS LAST,
                room_type DESC, deleted_at DESC NULLS LAST
        ) = 1
    ),
    changes AS (
        SELECT * FROM per_instant
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY room_id ORDER BY valid_from)
    )
SELECT
    room_id, valid_from, lead(valid_from) OVER (PARTITION BY room_id ORDER BY valid_from) AS valid_to,
    property_id, room_number, room_type, deleted_at
FROM changes
