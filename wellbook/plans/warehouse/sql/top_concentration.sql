-- The five largest companies' and areas' share of each month.
WITH shares AS (
  SELECT fluid, dimension, period, sum(volume) AS total_volume,
    sum(volume) FILTER (volume_rank <= 5) AS top5_volume,
    100 * top5_volume / nullif(total_volume, 0) AS top5_share_pct
  FROM {{entity_panel}}
  WHERE dimension <> 'basin'
  GROUP BY fluid, dimension, period
)
SELECT *,
  lag(top5_share_pct, 12) OVER (PARTITION BY fluid, dimension ORDER BY period)
    AS yoy_top5_share_pct,
  top5_share_pct - yoy_top5_share_pct AS top5_share_yoy_pp
FROM shares
