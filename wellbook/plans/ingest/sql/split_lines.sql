-- Every line's unquoted fields; null where a quoted field never closes.
WITH terminated AS (
  SELECT *,
    if(line_no = 0, regexp_replace(record_text, '^\x{FEFF}', ''), record_text) || ',' AS body
  FROM source_lines
)
SELECT file_id, line_no,
  if(regexp_full_match(body, '(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)+'),
    [replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"')
        || regexp_replace(cell, '^"(?:[^"]|"")*"', '')
      FOR cell IN regexp_extract_all(body, '((?:"(?:[^"]|"")*")?(?:[^",][^,]*)?),', 1)],
    NULL) AS cells
FROM terminated
