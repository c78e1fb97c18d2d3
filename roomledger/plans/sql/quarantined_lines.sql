SELECT
    line_id, export_date, file_name,
    CASE WHEN malformed THEN 'malformed' WHEN _id IS NULL THEN 'missing_id' ELSE 'unreadable_date' END AS reason,
    line_text
FROM {export_documents}
WHERE malformed OR _id IS NULL OR unreadable_date
