-- Analytical provider rows from stored Practitioner resources (no names).
SELECT resource_id AS provider_id, (list_filter(json_extract(body, '$.identifier[*]'), lambda x: list_contains(json_extract_string(x, '$.type.coding[*].code'), 'NPI'))[1] ->> '$.value') AS npi, (list_filter(json_extract(body, '$.identifier[*]'), lambda x: list_contains(json_extract_string(x, '$.type.coding[*].code'), 'TAX'))[1] ->> '$.value') AS tax_id, (list_filter(json_extract(body, '$.identifier[*]'), lambda x: list_contains(json_extract_string(x, '$.type.coding[*].code'), 'RI'))[1] ->> '$.value') AS internal_id,
  json_extract_string(body, '$.gender') AS gender, json_extract_string(body, '$.qualification[0].code.text') AS qualification
FROM fhir_resource WHERE resource_type = 'Practitioner'
