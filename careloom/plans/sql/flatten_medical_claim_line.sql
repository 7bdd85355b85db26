-- One row per item of institutional and professional claims; the diagnosis is the one
-- whose sequence equals the item's first diagnosis pointer.
WITH c AS (
  SELECT resource_id, body FROM fhir_resource
  WHERE resource_type = 'Claim' AND json_extract_string(body, '$.type.coding[0].code') IN ('institutional', 'professional')
), i AS (
  SELECT resource_id, body, unnest(json_extract(body, '$.item[*]')) AS it FROM c
)
SELECT resource_id AS claim_id,
  CAST(json_extract(it, '$.sequence') AS INTEGER) AS line_number,
  json_extract_string(it, '$.productOrService.coding[0].code') AS service_code,
  json_extract_string(it, '$.revenue.coding[0].code') AS revenue_code,
  TRY_CAST(coalesce(json_extract_string(it, '$.servicedPeriod.start'), json_extract_string(it, '$.servicedDate')) AS DATE) AS serviced_start,
  TRY_CAST(coalesce(json_extract_string(it, '$.servicedPeriod.end'), json_extract_string(it, '$.servicedDate')) AS DATE) AS serviced_end,
  TRY_CAST(json_extract(it, '$.quantity.value') AS DOUBLE) AS quantity,
  TRY_CAST(json_extract_string(it, '$.unitPrice.value') AS DECIMAL(18,2)) AS unit_price,
  TRY_CAST(json_extract_string(it, '$.net.value') AS DECIMAL(18,2)) AS net_price,
  TRY_CAST(json_extract(it, '$.diagnosisSequence[0]') AS INTEGER) AS diagnosis_sequence,
  (list_filter(json_extract(body, '$.diagnosis[*]'),
     lambda x: TRY_CAST(json_extract(x, '$.sequence') AS INTEGER) = TRY_CAST(json_extract(it, '$.diagnosisSequence[0]') AS INTEGER))[1]
     ->> '$.diagnosisCodeableConcept.coding[0].code') AS diagnosis_code
FROM i
