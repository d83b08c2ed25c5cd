-- Every month cell of a year's row that isn't a placeholder.
WITH table_rows AS (
  SELECT page_id, unnest(regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)) AS markup
  FROM (SELECT DISTINCT * FROM price_pages)
), texts AS (
  SELECT page_id,
    [regexp_replace(
        regexp_replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&nbsp;|&#160;', ' ', 'g'),
        '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
      FOR cell IN regexp_extract_all(markup, '(?is)<td\b[^>]*>(.*?)</td>', 1)] AS cells
  FROM table_rows
), months AS (
  SELECT page_id, cells[1] AS year, unnest(range(1, 13)) AS month, unnest(cells[2:]) AS cell
  FROM texts WHERE len(cells) = 13 AND regexp_full_match(cells[1], '\d{4}')
)
SELECT page_id, make_date(year::INT, month, 1) AS period,
  if(regexp_full_match(cell, '\d+\.\d\d'), try_cast(cell AS DOUBLE), 0) AS price
FROM months
WHERE cell NOT IN ('', '-', '--', 'NA', 'W')
