-- Every line that isn't blank, with its document if it is one JSON object.
SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END AS document
FROM export_lines
WHERE regexp_matches(line_text, '\S')
