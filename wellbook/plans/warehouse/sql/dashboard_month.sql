-- The dashboard mart, joined together from the views that it contains.
WITH shares AS (SELECT * FROM {{top_concentration}}),
loads AS (
  SELECT dimension, entity_id, period, max(batched_at) AS loaded_at
  FROM {{entity_facts}} GROUP BY ALL
)
SELECT p.fluid, p.dimension, p.entity_id, p.period,
  d.entity_name, d.name_period, d.rule_version, d.legal_companies,
  if(p.fluid = 'oil', 'bbl', 'million_m3') AS volume_unit, p.days_in_month, p.volume, p.rate,
  p.volume_rank, p.reported_rows, p.valid_rows, p.producing_wells, p.is_absent,
  coalesce(own.loaded_at, basin.loaded_at) AS source_loaded_at,
  p.value_usd, p.daily_value_usd, y.ytd_value_usd, y.prior_ytd_value_usd, q.price_usd,
  CASE WHEN q.period IS NULL THEN 'unavailable' WHEN p.fluid = 'oil' THEN 'estimated_reference'
    ELSE 'estimated_reference_scenario' END AS valuation_method,
  c.mom_volume, c.mom_volume_delta, c.mom_volume_pct,
  c.yoy_volume, c.yoy_volume_delta, c.yoy_volume_pct,
  c.mom_rate, c.mom_rate_delta, c.mom_rate_pct, c.yoy_rate, c.yoy_rate_delta, c.yoy_rate_pct,
  c.mom_value_usd, c.yoy_value_usd, s.top5_share_pct, s.yoy_top5_share_pct, s.top5_share_yoy_pp,
  sc.top5_share_pct AS top5_company_share_pct, sc.yoy_top5_share_pct AS yoy_top5_company_share_pct,
  sc.top5_share_yoy_pp AS top5_company_share_yoy_pp,
  sa.top5_share_pct AS top5_area_share_pct, sa.yoy_top5_share_pct AS yoy_top5_area_share_pct,
  sa.top5_share_yoy_pp AS top5_area_share_yoy_pp,
  c.contribution_selected,
  if(count(c.yoy_rate_delta) OVER league > 0,
    sum(if(c.contribution_selected, 0, c.yoy_rate_delta)) OVER league, NULL) AS rest_rate_delta
FROM {{entity_panel}} p
JOIN {{entity_directory}} d USING (dimension, entity_id)
JOIN {{marked_contributors}} c USING (fluid, dimension, entity_id, period)
JOIN {{ytd_growth}} y USING (fluid, dimension, entity_id, period)
LEFT JOIN loads own USING (dimension, entity_id, period)
LEFT JOIN shares s USING (fluid, dimension, period)
LEFT JOIN {{shown_prices}} q ON q.fluid = p.fluid AND q.period = p.period
LEFT JOIN loads basin ON basin.dimension = 'basin' AND basin.period = p.period
LEFT JOIN shares sc ON sc.dimension = 'company' AND sc.fluid = p.fluid AND sc.period = p.period
LEFT JOIN shares sa ON sa.dimension = 'area' AND sa.fluid = p.fluid AND sa.period = p.period
WINDOW league AS (PARTITION BY p.fluid, p.dimension, p.period)
