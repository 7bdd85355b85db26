-- Analytical condition rows from stored Condition resources.
SELECT resource_id AS condition_id, coalesce(nullif(json_extract_string(body, '$.subject.id'), ''), nullif(string_split(json_extract_string(body, '$.subject.reference'), '/')[-1], '')) AS patient_id,
  json_extract_string(body, '$.clinicalStatus.coding[0].code') AS clinical_status, json_extract_string(body, '$.verificationStatus.coding[0].code') AS verification_status,
  json_extract_string(body, '$.severity.coding[0].code') AS severity, json_extract_string(body, '$.code.coding[0].code') AS code, json_extract_string(body, '$.code.coding[0].system') AS code_system,
  (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.onsetDateTime')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.onsetDateTime')), 1, 10) AS DATE) END) AS onset, (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.abatementDateTime')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.abatementDateTime')), 1, 10) AS DATE) END) AS abatement
FROM fhir_resource WHERE resource_type = 'Condition'
