SELECT export_date FROM export_lines
EXCEPT
SELECT export_date FROM {export_documents} WHERE malformed
