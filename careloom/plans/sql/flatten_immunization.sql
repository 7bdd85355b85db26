-- Analytical immunization rows from stored Immunization resources.
SELECT resource_id AS immunization_id, coalesce(nullif(json_extract_string(body, '$.patient.id'), ''), nullif(string_split(json_extract_string(body, '$.patient.reference'), '/')[-1], '')) AS patient_id, json_extract_string(body, '$.status') AS status,
  json_extract_string(body, '$.vaccineCode.coding[0].code') AS vaccine_code, (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.occurrenceDateTime')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.occurrenceDateTime')), 1, 10) AS DATE) END) AS occurrence, json_extract_string(body, '$.lotNumber') AS lot,
  json_extract_string(body, '$.site.coding[0].code') AS site, json_extract_string(body, '$.route.coding[0].code') AS route, TRY_CAST(json_extract(body, '$.doseQuantity.value') AS DOUBLE) AS dose_value, json_extract_string(body, '$.doseQuantity.unit') AS dose_unit
FROM fhir_resource WHERE resource_type = 'Immunization'
