-- The lines of the three known files, spread over the columns of the raw tables.
WITH spread AS (
    SELECT
        line_id, export_date, file_name, line_text,
        document IS NULL AS malformed,
        replace(file_name, '.jsonl', '') AS table_name,
        document ->> '_id' AS _id,
        if(table_name = 'properties', document ->> 'name', NULL) AS name,
        if(table_name = 'properties', document ->> 'city', NULL) AS city,
        if(table_name = 'properties', document ->> 'lease_start_date', NULL) AS lease_start_date,
        if(table_name = 'properties', document ->> 'lease_end_date', NULL) AS lease_end_date,
        if(table_name = 'rooms', document ->> 'propertyId', NULL) AS property_id,
        if(table_name = 'rooms', document ->> 'room_number', NULL) AS room_number,
        if(table_name = 'rooms', document ->> 'type', NULL) AS type,
        if(table_name = 'tenancies', document ->> 'roomId', NULL) AS room_id,
        if(table_name = 'tenancies', document ->> 'tenant_id', NULL) AS tenant_id,
        if(table_name = 'tenancies', document ->> 'checkInDate', NULL) AS check_in_date,
        if(table_name = 'tenancies', document ->> 'checkOutDate', NULL) AS check_out_date,
        if(table_name = 'tenancies', document ->> 'status', NULL) AS status,
        document ->> 'updatedAt' AS updated_at,
        if(table_name <> 'tenancies', document ->> 'deletedAt', NULL) AS deleted_at
    FROM {export_objects}
    WHERE file_name IN ('properties.jsonl', 'rooms.jsonl', 'tenancies.jsonl')
)
SELECT
    *,
    list_bool_or([
        text IS NOT NULL AND {day_of(text)} IS NULL
        FOR text IN [lease_start_date, lease_end_date, check_in_date, check_out_date, updated_at, deleted_at]
    ]) AS unreadable_date
FROM spread
