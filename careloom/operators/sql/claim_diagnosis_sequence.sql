-- Distinct diagnoses of each medical claim, numbered by first position:
-- slot codes by line (numeric line number, blank last, then row id) and slot,
-- then the principal code, then the admitting code.
WITH l AS (
  SELECT tenant_id, claim_id, row_id,
         CASE WHEN regexp_full_match(regexp_replace(line_number, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?')
              THEN CAST(regexp_replace(line_number, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)) END AS ln,
         diagnosis_code_1, diagnosis_code_2, diagnosis_code_3, diagnosis_code_4, diagnosis_code_5, diagnosis_code_6,
         primary_diagnosis, admitting_diagnosis
  FROM medical_claim_stage
), c AS (
  SELECT tenant_id, claim_id, 0 AS grp, ln, row_id, 1 AS slot, diagnosis_code_1 AS code FROM l
  UNION ALL SELECT tenant_id, claim_id, 0, ln, row_id, 2, diagnosis_code_2 FROM l
  UNION ALL SELECT tenant_id, claim_id, 0, ln, row_id, 3, diagnosis_code_3 FROM l
  UNION ALL SELECT tenant_id, claim_id, 0, ln, row_id, 4, diagnosis_code_4 FROM l
  UNION ALL SELECT tenant_id, claim_id, 0, ln, row_id, 5, diagnosis_code_5 FROM l
  UNION ALL SELECT tenant_id, claim_id, 0, ln, row_id, 6, diagnosis_code_6 FROM l
  UNION ALL SELECT tenant_id, claim_id, 1, ln, row_id, 0, primary_diagnosis FROM l
  UNION ALL SELECT tenant_id, claim_id, 2, ln, row_id, 0, admitting_diagnosis FROM l
), n AS (
  SELECT tenant_id, claim_id, grp, ln, row_id, slot,
         upper(nullif(regexp_replace(code, '^\s+|\s+$', '', 'g'), '')) AS code
  FROM c
), f AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, claim_id, code
                               ORDER BY grp, ln IS NULL, ln, row_id, slot) AS k
  FROM n WHERE code IS NOT NULL
)
SELECT tenant_id, claim_id,
       CAST(row_number() OVER (PARTITION BY tenant_id, claim_id ORDER BY grp, ln IS NULL, ln, row_id, slot) AS INTEGER) AS sequence,
       code AS diagnosis_code
FROM f WHERE k = 1
