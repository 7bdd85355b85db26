-- One practitioner per (tenant, trimmed NPI): names and TIN of the earliest loaded row
-- (then smallest row id), and the number of distinct members naming the NPI.
WITH b AS (
  SELECT *, nullif(regexp_replace(physician_npi, '^\s+|\s+$', '', 'g'), '') AS npi FROM beneficiary_stage
), r AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, npi ORDER BY created_ts NULLS LAST, row_id) AS k,
         count(DISTINCT member_id) OVER (PARTITION BY tenant_id, npi) AS mc
  FROM b WHERE npi IS NOT NULL
)
SELECT tenant_id, npi AS physician_npi, physician_first_name AS first_name, physician_last_name AS last_name,
       provider_org_tin AS org_tin, CAST(mc AS BIGINT) AS member_count
FROM r WHERE k = 1
