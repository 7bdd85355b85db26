-- Institutional and professional claim headers with first diagnosis and procedure by sequence.
WITH c AS (
  SELECT resource_id, body, json_extract_string(body, '$.type.coding[0].code') AS claim_type FROM fhir_resource WHERE resource_type = 'Claim'
)
SELECT resource_id AS claim_id, claim_type, coalesce(nullif(json_extract_string(body, '$.patient.id'), ''), nullif(string_split(json_extract_string(body, '$.patient.reference'), '/')[-1], '')) AS patient_id,
  (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.billablePeriod.start')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.billablePeriod.start')), 1, 10) AS DATE) END) AS billable_start, (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.billablePeriod.end')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.billablePeriod.end')), 1, 10) AS DATE) END) AS billable_end, coalesce(nullif(json_extract_string(body, '$.insurer.id'), ''), nullif(string_split(json_extract_string(body, '$.insurer.reference'), '/')[-1], '')) AS payer_id,
  (SELECT json_extract_string(x, '$.diagnosisCodeableConcept.coding[0].code') FROM unnest(json_extract(body, '$.diagnosis[*]')) AS t(x)
     ORDER BY TRY_CAST(json_extract(x, '$.sequence') AS INTEGER) NULLS LAST LIMIT 1) AS first_diagnosis,
  (SELECT json_extract_string(x, '$.procedureCodeableConcept.coding[0].code') FROM unnest(json_extract(body, '$.procedure[*]')) AS t(x)
     ORDER BY TRY_CAST(json_extract(x, '$.sequence') AS INTEGER) NULLS LAST LIMIT 1) AS first_procedure,
  coalesce(nullif(json_extract_string(body, '$.insurance[0].coverage.id'), ''), nullif(string_split(json_extract_string(body, '$.insurance[0].coverage.reference'), '/')[-1], '')) AS coverage_id,
  CAST(coalesce(json_array_length(body, '$.item'), 0) AS INTEGER) AS item_count
FROM c WHERE claim_type IN ('institutional', 'professional')
