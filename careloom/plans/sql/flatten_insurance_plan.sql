-- Analytical insurance-plan rows from stored InsurancePlan resources.
SELECT resource_id AS plan_id, json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.status') AS status, json_extract_string(body, '$.type[0].coding[0].code') AS plan_type,
  (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.period.start')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.period.start')), 1, 10) AS DATE) END) AS period_start, coalesce(nullif(json_extract_string(body, '$.ownedBy.id'), ''), nullif(string_split(json_extract_string(body, '$.ownedBy.reference'), '/')[-1], '')) AS payer_id
FROM fhir_resource WHERE resource_type = 'InsurancePlan'
