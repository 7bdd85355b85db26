-- Per roster batch: rows, rows with a blank key (member id, payer id, birth date), passed.
SELECT file_batch_id, count(*) AS rows,
  count(*) FILTER (WHERE nullif(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '') IS NULL
                      OR nullif(regexp_replace(insurance_company_id, '^\s+|\s+$', '', 'g'), '') IS NULL
                      OR member_dob IS NULL) AS blank_rows,
  count(*) FILTER (WHERE nullif(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '') IS NULL
                      OR nullif(regexp_replace(insurance_company_id, '^\s+|\s+$', '', 'g'), '') IS NULL
                      OR member_dob IS NULL) = 0 AS passed
FROM beneficiary_stage GROUP BY file_batch_id
