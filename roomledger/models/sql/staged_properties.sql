SELECT
    _id AS id,
    coalesce(upper(name), 'UNKNOWN') AS property_name,
    coalesce(upper(city), 'UNKNOWN') AS property_city,
    {day_of(lease_start_date)} AS lease_start_date,
    {day_of(lease_end_date)} AS lease_end_date,
    {day_of(updated_at)} AS updated_at,
    {day_of(deleted_at)} AS deleted_at,
    raw.deleted_at IS NOT NULL AS is_deleted
FROM {property_documents} AS raw
