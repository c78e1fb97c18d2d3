SELECT
    export_date,
    file_name,
    count(*) FILTER (NOT malformed) AS documents,
    count(DISTINCT _id) AS distinct_ids,
    count(*) FILTER (malformed) AS malformed_lines
FROM {export_documents}
GROUP BY export_date, file_name
