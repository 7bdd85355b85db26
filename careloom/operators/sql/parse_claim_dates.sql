-- Claim dates parsed by the ordered layout list; dates at or before 1899-12-31 are NULL;
-- a period missing one bound copies the other.
WITH p AS (
  SELECT row_id,
  (CASE WHEN coalesce(CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{2})/(\d{2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{4})(\d{2})(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{4})\.(\d{2})\.(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{4})/(\d{2})/(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{2})-(\d{2})-(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{2})(\d{2})(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) > DATE '1899-12-31' THEN coalesce(CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{2})/(\d{2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})/(\d{2})/(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{4})(\d{2})(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})(\d{2})(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{4})\.(\d{2})\.(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})\.(\d{2})\.(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{4})/(\d{2})/(\d{2})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 1), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{4})/(\d{2})/(\d{2})$', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{2})-(\d{2})-(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})-(\d{2})-(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{2})(\d{2})(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{2})(\d{2})(\d{4})$', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), 4, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(member_dob, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS DATE) END) END) AS member_dob,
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
)
SELECT row_id, member_dob,
  coalesce(claim_start_date, claim_end_date) AS claim_start_date,
  coalesce(claim_end_date, claim_start_date) AS claim_end_date,
  coalesce(service_start_date, service_end_date) AS service_start_date,
  coalesce(service_end_date, service_start_date) AS service_end_date
FROM p
