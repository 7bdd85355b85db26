-- One row per observation and component (index 0 for the observation when it has none).
WITH o AS (
  SELECT resource_id, coalesce(nullif(json_extract_string(body, '$.subject.id'), ''), nullif(string_split(json_extract_string(body, '$.subject.reference'), '/')[-1], '')) AS patient_id, json_extract_string(body, '$.status') AS status, json_extract_string(body, '$.code.coding[0].code') AS code,
    TRY_CAST(json_extract(body, '$.valueQuantity.value') AS DOUBLE) AS value, json_extract_string(body, '$.valueQuantity.unit') AS unit,
    json_extract_string(body, '$.interpretation[0].coding[0].code') AS interpretation,
    TRY_CAST(json_extract(body, '$.referenceRange[0].low.value') AS DOUBLE) AS range_low, TRY_CAST(json_extract(body, '$.referenceRange[0].high.value') AS DOUBLE) AS range_high,
    (CASE WHEN trim(coalesce(json_extract_string(body, '$.effectiveDateTime'), json_extract_string(body, '$.effectivePeriod.start'))) <> '' THEN (TRY_CAST(coalesce(json_extract_string(body, '$.effectiveDateTime'), json_extract_string(body, '$.effectivePeriod.start')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END) AS effective_start,
    json_extract(body, '$.component[*]') AS comps
  FROM fhir_resource WHERE resource_type = 'Observation'
), x AS (
  SELECT *, unnest(comps) AS comp, unnest(range(1, len(comps) + 1)) AS idx FROM o
)
SELECT resource_id AS observation_id, CAST(idx AS INTEGER) AS component_index, patient_id, status,
  json_extract_string(comp, '$.code.coding[0].code') AS code,
  TRY_CAST(json_extract(comp, '$.valueQuantity.value') AS DOUBLE) AS value, json_extract_string(comp, '$.valueQuantity.unit') AS unit,
  interpretation, range_low, range_high, effective_start
FROM x
UNION ALL
SELECT resource_id, 0, patient_id, status, code, value, unit, interpretation, range_low, range_high, effective_start
FROM o WHERE coalesce(len(comps), 0) = 0
