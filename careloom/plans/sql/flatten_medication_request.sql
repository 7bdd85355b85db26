-- Analytical prescription rows from stored MedicationRequest resources.
SELECT resource_id AS request_id, coalesce(nullif(json_extract_string(body, '$.subject.id'), ''), nullif(string_split(json_extract_string(body, '$.subject.reference'), '/')[-1], '')) AS patient_id, json_extract_string(body, '$.status') AS status, json_extract_string(body, '$.intent') AS intent,
  json_extract_string(body, '$.medicationCodeableConcept.coding[0].code') AS medication_code, (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.authoredOn')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.authoredOn')), 1, 10) AS DATE) END) AS authored,
  TRY_CAST(json_extract(body, '$.dispenseRequest.quantity.value') AS DOUBLE) AS dispense_quantity, TRY_CAST(json_extract(body, '$.dispenseRequest.expectedSupplyDuration.value') AS DOUBLE) AS supply_days,
  json_extract_string(body, '$.dosageInstruction[0].text') AS dosage_text
FROM fhir_resource WHERE resource_type = 'MedicationRequest'
