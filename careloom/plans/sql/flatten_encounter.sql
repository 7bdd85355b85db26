-- Analytical encounter rows from stored Encounter resources; period in UTC.
SELECT resource_id AS encounter_id, coalesce(nullif(json_extract_string(body, '$.subject.id'), ''), nullif(string_split(json_extract_string(body, '$.subject.reference'), '/')[-1], '')) AS patient_id, json_extract_string(body, '$.status') AS status,
  json_extract_string(body, '$.class.code') AS class_code, json_extract_string(body, '$.type[0].coding[0].code') AS type_code,
  (CASE WHEN trim(json_extract_string(body, '$.period.start')) <> '' THEN (TRY_CAST(json_extract_string(body, '$.period.start') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END) AS period_start, (CASE WHEN trim(json_extract_string(body, '$.period.end')) <> '' THEN (TRY_CAST(json_extract_string(body, '$.period.end') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END) AS period_end,
  json_extract_string(body, '$.hospitalization.admitSource.coding[0].code') AS admit_source, json_extract_string(body, '$.hospitalization.dischargeDisposition.coding[0].code') AS disposition,
  coalesce(nullif(json_extract_string(body, '$.location[0].location.id'), ''), nullif(string_split(json_extract_string(body, '$.location[0].location.reference'), '/')[-1], '')) AS facility_id, coalesce(nullif(json_extract_string(body, '$.serviceProvider.id'), ''), nullif(string_split(json_extract_string(body, '$.serviceProvider.reference'), '/')[-1], '')) AS practice_id
FROM fhir_resource WHERE resource_type = 'Encounter'
