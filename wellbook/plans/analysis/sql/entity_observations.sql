-- The months in which each entity reported, once per mode.
SELECT *, unnest(['volume', 'value']) AS mode, unnest([volume, value_usd]) AS shown
FROM {{entity_panel}}
WHERE NOT is_absent
