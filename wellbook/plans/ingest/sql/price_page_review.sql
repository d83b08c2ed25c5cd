-- Whether each saved price page can be trusted.
WITH quoted AS (
  SELECT page_id, count(*) AS quotes, count(DISTINCT period) AS months, min(price) AS lowest
  FROM {{quoted_cells}} GROUP BY page_id
), pages AS (
  SELECT DISTINCT *,
    try_strptime(regexp_extract(html, 'Release Date:\s*(\d{1,2}/\d{1,2}/\d{4})', 1), '%m/%d/%Y'
    )::DATE AS released_on
  FROM price_pages
)
SELECT page_id, product,
  CASE WHEN ((product = 'oil' AND contains(html, 'Dollars per Barrel'))
      OR (product = 'gas' AND contains(html, 'Dollars per Million Btu'))) IS NOT TRUE
      THEN 'wrong_series'
    WHEN lowest = 0 THEN 'bad_price'
    WHEN quotes IS NULL THEN 'no_prices'
    WHEN released_on IS NULL THEN 'no_release_date'
    WHEN months < quotes THEN 'duplicate_month'
    WHEN released_on > timezone('UTC', retrieved_at)::DATE THEN 'released_after_retrieval'
    ELSE 'ok' END AS status,
  released_on, if(status = 'ok', quotes, 0) AS quote_count
FROM pages LEFT JOIN quoted USING (page_id)
