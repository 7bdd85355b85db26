-- Pharmacy claims: stored claims that carry a prescription reference.
SELECT resource_id AS claim_id, coalesce(nullif(json_extract_string(body, '$.patient.id'), ''), nullif(string_split(json_extract_string(body, '$.patient.reference'), '/')[-1], '')) AS patient_id, coalesce(nullif(json_extract_string(body, '$.prescription.id'), ''), nullif(string_split(json_extract_string(body, '$.prescription.reference'), '/')[-1], '')) AS prescription_id,
  (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.billablePeriod.start')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.billablePeriod.start')), 1, 10) AS DATE) END) AS billable_start, coalesce(nullif(json_extract_string(body, '$.insurer.id'), ''), nullif(string_split(json_extract_string(body, '$.insurer.reference'), '/')[-1], '')) AS payer_id,
  CAST(coalesce(json_array_length(body, '$.item'), 0) AS INTEGER) AS item_count
FROM fhir_resource WHERE resource_type = 'Claim' AND coalesce(nullif(json_extract_string(body, '$.prescription.id'), ''), nullif(string_split(json_extract_string(body, '$.prescription.reference'), '/')[-1], '')) IS NOT NULL
