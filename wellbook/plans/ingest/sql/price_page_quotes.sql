-- The quotes of all trusted pages.
SELECT page_id, period, product, price, released_on, retrieved_at
FROM {{quoted_cells}}
JOIN {{price_page_review}} USING (page_id)
JOIN (SELECT DISTINCT page_id, retrieved_at FROM price_pages) USING (page_id)
WHERE status = 'ok'
