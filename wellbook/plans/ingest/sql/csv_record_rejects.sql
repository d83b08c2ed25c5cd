-- Every record that breaks the field contract.
SELECT file_id, line_no, coalesce(fault, 'duplicate_grain') AS reason
FROM {{typed_records}}
QUALIFY fault IS NOT NULL
  OR row_number() OVER (PARTITION BY file_id, idpozo, mes, fault ORDER BY line_no) > 1
