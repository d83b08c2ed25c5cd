-- The extent of the compiled map and how many areas it shows.
SELECT count(*) AS area_count, count(*) FILTER (status = 'mapped') AS mapped_count,
  min(min_lon) AS min_lon, min(min_lat) AS min_lat, max(max_lon) AS max_lon, max(max_lat) AS max_lat
FROM {{area_map_compile}}
