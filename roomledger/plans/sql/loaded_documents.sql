SELECT * EXCLUDE (line_id, export_date, file_name, line_text, malformed, unreadable_date)
FROM {export_documents}
WHERE export_date = (SELECT max(export_date) FROM {sound_exports})
