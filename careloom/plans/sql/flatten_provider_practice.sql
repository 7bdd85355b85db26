-- Analytical provider-practice rows from stored PractitionerRole resources.
SELECT resource_id AS role_id, coalesce(nullif(json_extract_string(body, '$.practitioner.id'), ''), nullif(string_split(json_extract_string(body, '$.practitioner.reference'), '/')[-1], '')) AS provider_id, coalesce(nullif(json_extract_string(body, '$.organization.id'), ''), nullif(string_split(json_extract_string(body, '$.organization.reference'), '/')[-1], '')) AS practice_id,
  json_extract_string(body, '$.specialty[0].coding[0].code') AS specialty, (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.period.start')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.period.start')), 1, 10) AS DATE) END) AS period_start
FROM fhir_resource WHERE resource_type = 'PractitionerRole'
