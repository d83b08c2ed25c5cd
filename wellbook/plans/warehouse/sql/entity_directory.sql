-- Every reporting entity with its current name and legal companies.
SELECT dimension, entity_id, first(entity_name ORDER BY period DESC, entity_name) AS entity_name,
  max(period) AS name_period, max(rule_version) AS rule_version,
  array_to_string(
    [pair[1] || '=' || pair[2] FOR pair IN list_sort(list(DISTINCT [legal_id, legal_name]))],
    '|') AS legal_companies
FROM {{entity_facts}}
GROUP BY dimension, entity_id
