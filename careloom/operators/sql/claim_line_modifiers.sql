-- Distinct non-blank modifiers of each staged line with the slot where each first occurs.
WITH m AS (
  SELECT row_id, claim_id, 1 AS slot, service_modifier_1 AS v FROM medical_claim_stage
  UNION ALL SELECT row_id, claim_id, 2, service_modifier_2 FROM medical_claim_stage
  UNION ALL SELECT row_id, claim_id, 3, service_modifier_3 FROM medical_claim_stage
  UNION ALL SELECT row_id, claim_id, 4, service_modifier_4 FROM medical_claim_stage
), n AS (
  SELECT row_id, claim_id, slot, upper(nullif(regexp_replace(v, '^\s+|\s+$', '', 'g'), '')) AS modifier FROM m
)
SELECT row_id, claim_id, CAST(min(slot) AS INTEGER) AS position, modifier
FROM n WHERE modifier IS NOT NULL
GROUP BY row_id, claim_id, modifier
