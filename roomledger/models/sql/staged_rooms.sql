SELECT
    _id AS id,
    property_id,
    room_number,
    coalesce(upper(type), 'UNKNOWN') AS room_type,
    {day_of(updated_at)} AS updated_at,
    {day_of(deleted_at)} AS deleted_at,
    raw.deleted_at IS NOT NULL AS is_deleted
FROM {room_documents} AS raw
