-- USD per basin, legal company and area, compared by self-joins on the calendar.
WITH totals AS (
  SELECT entity_type,
    CASE entity_type WHEN 'basin' THEN 'total'
      WHEN 'company' THEN coalesce(company_id, '__missing__')
      ELSE coalesce(area_id, '__missing__') END AS entity_id,
    period, sum(oil_bbl) AS oil_bbl, sum(gas_m3) AS gas_m3,
    if(bool_and(gas_mmbtu IS NOT NULL), sum(gas_mmbtu), NULL) AS gas_mmbtu,
    if(bool_and(oil_usd IS NOT NULL), sum(oil_usd), NULL) AS oil_usd,
    if(bool_and(gas_usd IS NOT NULL), sum(gas_usd), NULL) AS gas_usd
  FROM (SELECT *, unnest(['basin', 'company', 'area']) AS entity_type FROM {{well_valuation}})
  GROUP BY ALL
), summed AS (
  SELECT *,
    if(count(oil_usd) OVER y = month(period), sum(oil_usd) OVER y, NULL) AS oil_ytd_usd,
    if(count(gas_usd) OVER y = month(period), sum(gas_usd) OVER y, NULL) AS gas_ytd_usd
  FROM totals
  WINDOW y AS (PARTITION BY entity_type, entity_id, year(period) ORDER BY period)
)
SELECT c.entity_type, c.entity_id, c.period, c.oil_bbl, c.gas_m3, c.gas_mmbtu,
  c.oil_usd, c.oil_ytd_usd,
  c.oil_usd - m.oil_usd AS oil_mom_delta, 100 * oil_mom_delta / nullif(m.oil_usd, 0) AS oil_mom_pct,
  c.oil_usd - y.oil_usd AS oil_yoy_delta, 100 * oil_yoy_delta / nullif(y.oil_usd, 0) AS oil_yoy_pct,
  100 * (c.oil_ytd_usd - y.oil_ytd_usd) / nullif(y.oil_ytd_usd, 0) AS oil_ytd_pct,
  c.gas_usd, c.gas_ytd_usd,
  c.gas_usd - m.gas_usd AS gas_mom_delta, 100 * gas_mom_delta / nullif(m.gas_usd, 0) AS gas_mom_pct,
  c.gas_usd - y.gas_usd AS gas_yoy_delta, 100 * gas_yoy_delta / nullif(y.gas_usd, 0) AS gas_yoy_pct,
  100 * (c.gas_ytd_usd - y.gas_ytd_usd) / nullif(y.gas_ytd_usd, 0) AS gas_ytd_pct
FROM summed c
LEFT JOIN summed m ON m.entity_type = c.entity_type AND m.entity_id = c.entity_id
  AND m.period = c.period - INTERVAL 1 MONTH
LEFT JOIN summed y ON y.entity_type = c.entity_type AND y.entity_id = c.entity_id
  AND y.period = c.period - INTERVAL 12 MONTH
