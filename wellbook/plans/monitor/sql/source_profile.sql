-- The profile of each month of every usable download.
SELECT * EXCLUDE (content, scope_content) FROM {{download_months}}
