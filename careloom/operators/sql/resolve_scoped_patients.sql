-- EHR vital rows matched to stored patients by MR record number within the practice
-- (identifier system 'urn:practice:' + practice); smallest id wins; unmatched dropped.
WITH reg AS (
  SELECT tenant_id AS t, substr(trim(x ->> '$.system'), 14) AS practice, trim(x ->> '$.value') AS v, resource_id
  FROM (SELECT tenant_id, resource_id, unnest(json_extract(body, '$.identifier[*]')) AS x FROM fhir_resource WHERE resource_type = 'Patient')
  WHERE trim(x ->> '$.type.coding[0].code') = 'MR' AND trim(x ->> '$.system') LIKE 'urn:practice:%' AND trim(x ->> '$.value') <> ''
), v AS (SELECT DISTINCT row_id, tenant_id, apuid, patient_id FROM vital_feed)
SELECT v.row_id, v.tenant_id, v.apuid, v.patient_id, min(reg.resource_id) AS patient_resource_id
FROM v JOIN reg ON reg.t = v.tenant_id AND reg.practice = v.apuid AND reg.v = trim(v.patient_id)
GROUP BY ALL
