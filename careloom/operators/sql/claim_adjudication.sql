-- Line and claim adjudication amounts: plain signed decimals as decimal(18,2), else NULL.
WITH s AS (
  SELECT row_id, claim_id,
    regexp_replace(service_line_charges, '^\s+|\s+$', '', 'g') AS a1,
    regexp_replace(line_amount_paid, '^\s+|\s+$', '', 'g') AS a2,
    regexp_replace(line_deduct_amount, '^\s+|\s+$', '', 'g') AS a3,
    regexp_replace(line_copay_amount, '^\s+|\s+$', '', 'g') AS a4,
    regexp_replace(claim_total_charges, '^\s+|\s+$', '', 'g') AS a5,
    regexp_replace(claim_total_paid, '^\s+|\s+$', '', 'g') AS a6,
    regexp_replace(claim_deduct_amount, '^\s+|\s+$', '', 'g') AS a7,
    regexp_replace(claim_copay_amount, '^\s+|\s+$', '', 'g') AS a8
  FROM medical_claim_stage
)
SELECT row_id, claim_id,
  CASE WHEN regexp_full_match(a1, '[+-]?\d+(\.\d+)?') THEN TRY_CAST(a1 AS DECIMAL(18,2)) END AS submitted,
  CASE WHEN regexp_full_match(a2, '[+-]?\d+(\.\d+)?') THEN TRY_CAST(a2 AS DECIMAL(18,2)) END AS benefit,
  CASE WHEN regexp_full_match(a3, '[+-]?\d+(\.\d+)?') THEN TRY_CAST(a3 AS DECIMAL(18,2)) END AS deductible,
  CASE WHEN regexp_full_match(a4, '[+-]?\d+(\.\d+)?') THEN TRY_CAST(a4 AS DECIMAL(18,2)) END AS copay,
  CASE WHEN regexp_full_match(a5, '[+-]?\d+(\.\d+)?') THEN TRY_CAST(a5 AS DECIMAL(18,2)) END AS claim_submitted,
  CASE WHEN regexp_full_match(a6, '[+-]?\d+(\.\d+)?') THEN TRY_CAST(a6 AS DECIMAL(18,2)) END AS claim_payment,
  CASE WHEN regexp_full_match(a7, '[+-]?\d+(\.\d+)?') THEN TRY_CAST(a7 AS DECIMAL(18,2)) END AS claim_deductible,
  CASE WHEN regexp_full_match(a8, '[+-]?\d+(\.\d+)?') THEN TRY_CAST(a8 AS DECIMAL(18,2)) END AS claim_copay
FROM s
