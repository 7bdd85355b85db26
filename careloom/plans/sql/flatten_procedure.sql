-- Analytical procedure rows from stored Procedure resources.
SELECT resource_id AS procedure_id, coalesce(nullif(json_extract_string(body, '$.subject.id'), ''), nullif(string_split(json_extract_string(body, '$.subject.reference'), '/')[-1], '')) AS patient_id, json_extract_string(body, '$.status') AS status,
  json_extract_string(body, '$.code.coding[0].code') AS code, (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.performedPeriod.start')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.performedPeriod.start')), 1, 10) AS DATE) END) AS performed_start, (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.performedPeriod.end')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.performedPeriod.end')), 1, 10) AS DATE) END) AS performed_end,
  CASE WHEN trim(json_extract_string(body, '$.outcome.text')) <> '' THEN json_extract_string(body, '$.outcome.text') END AS outcome
FROM fhir_resource WHERE resource_type = 'Procedure'
