-- The year to date, its growth and the record month as of each observation.
WITH sums AS (
  SELECT *, if(count(shown) OVER y = month(period), sum(shown) OVER y, NULL) AS ytd,
    if(bool_and(shown IS NOT NULL) OVER h,
      max({size: round(shown, 6), period: period, shown: shown}) OVER h, NULL) AS best,
    min(period) OVER h AS history_start
  FROM {{entity_observations}}
  WINDOW h AS (PARTITION BY fluid, dimension, entity_id, mode ORDER BY period),
    y AS (PARTITION BY fluid, dimension, entity_id, mode, year(period) ORDER BY period)
)
SELECT fluid, dimension, entity_id, period, mode, c.shown, c.ytd, p.ytd AS prior_ytd,
  if(p.ytd > 0, 100 * (c.ytd - p.ytd) / p.ytd, NULL) AS ytd_pct,
  c.best.period AS record_period, c.best.shown AS record_value, c.history_start
FROM sums c
LEFT JOIN (SELECT * REPLACE ((period + INTERVAL 12 MONTH)::DATE AS period) FROM sums) p
  USING (fluid, dimension, entity_id, mode, period)
