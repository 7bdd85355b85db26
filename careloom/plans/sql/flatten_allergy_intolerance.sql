-- Analytical allergy rows from stored AllergyIntolerance resources.
SELECT resource_id AS allergy_id, coalesce(nullif(json_extract_string(body, '$.patient.id'), ''), nullif(string_split(json_extract_string(body, '$.patient.reference'), '/')[-1], '')) AS patient_id, json_extract_string(body, '$.clinicalStatus.coding[0].code') AS clinical_status,
  json_extract_string(body, '$.criticality') AS criticality, json_extract_string(body, '$.code.coding[0].code') AS code,
  json_extract_string(body, '$.reaction[0].manifestation[0].coding[0].code') AS manifestation, json_extract_string(body, '$.reaction[0].severity') AS severity
FROM fhir_resource WHERE resource_type = 'AllergyIntolerance'
