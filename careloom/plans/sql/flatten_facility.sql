-- Analytical facility rows from stored Location resources.
SELECT resource_id AS facility_id, json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.status') AS status, json_extract_string(body, '$.identifier[0].value') AS identifier,
  (list_filter(json_extract(body, '$.telecom[*]'), lambda x: json_extract_string(x, '$.system') = 'phone')[1] ->> '$.value') AS phone,
  json_extract_string(body, '$.address.city') AS city, json_extract_string(body, '$.address.postalCode') AS zip, coalesce(nullif(json_extract_string(body, '$.managingOrganization.id'), ''), nullif(string_split(json_extract_string(body, '$.managingOrganization.reference'), '/')[-1], '')) AS practice_id
FROM fhir_resource WHERE resource_type = 'Location'
