-- Whether each downloaded month's records differ from those of the download before.
SELECT * EXCLUDE (content, scope_content),
  if(row_number() OVER w > 1, content IS DISTINCT FROM lag(content) OVER w, NULL) AS changed,
  if(row_number() OVER w > 1, scope_content IS DISTINCT FROM lag(scope_content) OVER w, NULL)
    AS scope_changed
FROM {{download_months}}
WINDOW w AS (PARTITION BY feed_id, period ORDER BY downloaded_at, file_id)
