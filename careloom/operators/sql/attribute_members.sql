-- One provider per member: highest total service count over all reports and periods
-- (ties: smallest TIN, then smallest NPI, NULL last); blank TINs left out.
WITH u AS (
  SELECT tenant_id, member_mbi,
         nullif(regexp_replace(provider_tin, '^\s+|\s+$', '', 'g'), '') AS tin,
         nullif(regexp_replace(provider_npi, '^\s+|\s+$', '', 'g'), '') AS npi,
         report_type, CAST(service_count AS BIGINT) AS sc
  FROM attribution_usage
), pr AS (
  SELECT tenant_id, member_mbi, tin, npi, report_type, sum(sc) AS s FROM u WHERE tin IS NOT NULL GROUP BY ALL
), pp AS (
  SELECT tenant_id, member_mbi, tin, npi, sum(s) AS total,
         arg_min(report_type, (-s, report_type)) AS sel
  FROM pr GROUP BY ALL
), w AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, member_mbi ORDER BY total DESC, tin, npi NULLS LAST) AS k FROM pp
)
SELECT tenant_id, member_mbi, tin AS provider_tin, npi AS provider_npi, CAST(total AS BIGINT) AS service_total,
       sel AS selected_by_report
FROM w WHERE k = 1
