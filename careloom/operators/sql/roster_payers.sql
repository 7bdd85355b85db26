-- Distinct payers of the roster per tenant: most frequent trimmed name (ties: smallest)
-- and the number of distinct members.
WITH b AS (
  SELECT tenant_id,
         nullif(regexp_replace(insurance_company_id, '^\s+|\s+$', '', 'g'), '') AS pid,
         nullif(regexp_replace(insurance_company_name, '^\s+|\s+$', '', 'g'), '') AS name,
         member_id
  FROM beneficiary_stage
), n AS (
  SELECT tenant_id, pid, name, count(*) AS c FROM b WHERE pid IS NOT NULL AND name IS NOT NULL GROUP BY ALL
), best AS (
  SELECT tenant_id, pid, name, row_number() OVER (PARTITION BY tenant_id, pid ORDER BY c DESC, name) AS k FROM n
), m AS (
  SELECT tenant_id, pid, count(DISTINCT member_id) AS mc FROM b WHERE pid IS NOT NULL GROUP BY ALL
)
SELECT m.tenant_id, m.pid AS insurance_company_id, best.name AS payer_name, CAST(m.mc AS BIGINT) AS member_count
FROM m LEFT JOIN best ON best.tenant_id = m.tenant_id AND best.pid = m.pid AND best.k = 1
