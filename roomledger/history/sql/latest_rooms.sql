SELECT * FROM raw_rooms
QUALIFY 1 = row_number() OVER (
    PARTITION BY _id
    ORDER BY
        {instant_of(updated_at)} DESC NULLS LAST,
        property_id DESC NULLS LAST, room_number DESC NULLS LAST, coalesce(upper(type), 'UNKNOWN') DESC,
        {day_of(updated_at)} DESC NULLS LAST, {day_of(deleted_at)} DESC NULLS LAST
)
