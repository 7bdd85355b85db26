-- Claim dates (parsed as in parse_claim_dates) shifted with the claim start as anchor:
-- June to December 30 days back, January to May 30 days forward; other dates move alike.
WITH p AS (
  SELECT row_id,
  (CASE WHEN coalesce(CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})/(\d{2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})(\d{2})(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})\.(\d{2})\.(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})/(\d{2})/(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})-(\d{2})-(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})(\d{2})(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) > DATE '1899-12-31' THEN coalesce(CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})/(\d{2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})(\d{2})(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})\.(\d{2})\.(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{4})/(\d{2})/(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})-(\d{2})-(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{2})(\d{2})(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) END) AS claim_start_date,
  (CASE WHEN coalesce(CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})/(\d{2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})(\d{2})(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})\.(\d{2})\.(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})/(\d{2})/(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})-(\d{2})-(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})(\d{2})(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) > DATE '1899-12-31' THEN coalesce(CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})/(\d{2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})(\d{2})(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})\.(\d{2})\.(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})/(\d{2})/(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})-(\d{2})-(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})(\d{2})(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(claim_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) END) AS claim_end_date,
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
    CASE WHEN regexp_full_match(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) END) AS service_start_date,
  (CASE WHEN coalesce(CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})/(\d{2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})(\d{2})(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})\.(\d{2})\.(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})/(\d{2})/(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})-(\d{2})-(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})(\d{2})(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) > DATE '1899-12-31' THEN coalesce(CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})/(\d{2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})(\d{2})(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})\.(\d{2})\.(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{4})/(\d{2})/(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})-(\d{2})-(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{2})(\d{2})(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(service_end_date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) END) AS service_end_date
  FROM medical_claim_stage
), c AS (
  SELECT row_id, coalesce(claim_start_date, claim_end_date) AS cs, coalesce(claim_end_date, claim_start_date) AS ce,
         coalesce(service_start_date, service_end_date) AS ss, coalesce(service_end_date, service_start_date) AS se
  FROM p
), o AS (SELECT *, CASE WHEN month(cs) >= 6 THEN -30 ELSE 30 END AS off FROM c)
SELECT row_id, CAST(cs + off AS DATE) AS claim_start_date,
  CASE WHEN cs IS NOT NULL THEN CAST(ce + off AS DATE) END AS claim_end_date,
  CASE WHEN cs IS NOT NULL THEN CAST(ss + off AS DATE) END AS service_start_date,
  CASE WHEN cs IS NOT NULL THEN CAST(se + off AS DATE) END AS service_end_date
FROM o
