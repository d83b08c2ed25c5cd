-- The fact of the retained snapshot.
WITH declarations AS (SELECT * FROM prior_declarations) SELECT * FROM {{well_month_fact}}
