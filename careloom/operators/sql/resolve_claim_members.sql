-- Stored patient of each staged claim member by RI identifier within the tenant; unmatched kept.
WITH reg AS (
  SELECT DISTINCT trim(tenant_id) AS t, trim(x ->> '$.value') AS v, resource_id
  FROM (SELECT tenant_id, resource_id, unnest(json_extract(body, '$.identifier[*]')) AS x FROM fhir_resource WHERE resource_type = 'Patient')
  WHERE coalesce(nullif(trim(x ->> '$.type.coding[0].code'), ''),
          CASE WHEN lower(x ->> '$.system') LIKE '%us-ssn%' THEN 'SS' WHEN lower(x ->> '$.system') LIKE '%us-npi%' THEN 'NPI'
               WHEN lower(x ->> '$.system') LIKE '%tax%' THEN 'TAX' ELSE 'RI' END) = 'RI'
    AND trim(x ->> '$.value') <> ''
), m AS (SELECT DISTINCT tenant_id, member_id FROM medical_claim_stage)
SELECT m.tenant_id, m.member_id, min(reg.resource_id) AS patient_resource_id, CAST(count(DISTINCT reg.resource_id) AS BIGINT) AS match_count
FROM m LEFT JOIN reg ON reg.t = trim(m.tenant_id) AND reg.v = trim(m.member_id)
GROUP BY m.tenant_id, m.member_id
