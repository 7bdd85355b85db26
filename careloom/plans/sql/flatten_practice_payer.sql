-- Organizations with a type: 'pay' to the payer table, others to the practice table.
WITH o AS (
  SELECT resource_id, json_extract_string(body, '$.type[0].coding[0].code') AS org_type, json_extract_string(body, '$.name') AS name, (list_filter(json_extract(body, '$.identifier[*]'), lambda x: list_contains(json_extract_string(x, '$.type.coding[*].code'), 'TAX'))[1] ->> '$.value') AS tax_id,
    json_extract_string(body, '$.address[0].city') AS city, json_extract_string(body, '$.address[0].state') AS state
  FROM fhir_resource WHERE resource_type = 'Organization'
)
SELECT resource_id AS organization_id, CASE WHEN org_type = 'pay' THEN 'payer' ELSE 'practice' END AS target,
  org_type, name, tax_id, city, state
FROM o WHERE org_type IS NOT NULL
