-- One header per medical claim: replayed lines (equal but for row id, batch and load time)
-- count once; lines renumbered by numeric line number (blank last), service start, row id.
WITH d AS (
  SELECT * EXCLUDE (row_id, file_batch_id, created_ts), min(row_id) AS row_id
  FROM medical_claim_stage
  GROUP BY ALL
), l AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(line_number, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?')
         THEN CAST(regexp_replace(line_number, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)) END AS ln,
    (CASE WHEN coalesce(CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})/(\d{2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})(\d{2})(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})\.(\d{2})\.(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})/(\d{2})/(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})-(\d{2})-(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})(\d{2})(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) > DATE '1899-12-31' THEN coalesce(CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})/(\d{2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})(\d{2})(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})\.(\d{2})\.(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})/(\d{2})/(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})-(\d{2})-(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})(\d{2})(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) END) AS svc
  FROM d
), r AS (
  SELECT *,
    row_number() OVER (PARTITION BY tenant_id, claim_id ORDER BY ln IS NULL, ln, svc IS NULL, svc, row_id) AS k,
    count(*) OVER (PARTITION BY tenant_id, claim_id) AS n,
    min(svc) OVER (PARTITION BY tenant_id, claim_id) AS first_svc,
    max(svc) OVER (PARTITION BY tenant_id, claim_id) AS last_svc
  FROM l
)
SELECT tenant_id, claim_id, member_id, insurance_company_id,
  CASE WHEN lower(regexp_replace(claim_type, '\s+', '', 'g')) LIKE 'i%' THEN 'institutional'
       WHEN lower(regexp_replace(claim_type, '\s+', '', 'g')) LIKE 'p%' THEN 'professional' END AS claim_kind,
  CAST(n AS INTEGER) AS line_count, first_svc AS first_service_date, last_svc AS last_service_date,
  CASE WHEN regexp_full_match(regexp_replace(claim_total_charges, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?')
       THEN TRY_CAST(regexp_replace(claim_total_charges, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS total_charges
FROM r WHERE k = 1
