-- Failing (row, field, rule) of the roster field rules; rules other than required skip NULL.
WITH b AS (SELECT * FROM beneficiary_stage), e AS (
  SELECT row_id, file_batch_id, 'member_id' AS field, 'required' AS rule, member_id AS value FROM b
    WHERE nullif(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '') IS NULL
  UNION ALL SELECT row_id, file_batch_id, 'member_id', 'max_length', member_id FROM b WHERE length(member_id) > 20
  UNION ALL SELECT row_id, file_batch_id, 'member_state', 'exact_length', member_state FROM b WHERE length(member_state) <> 2
  UNION ALL SELECT row_id, file_batch_id, 'member_state', 'choices', member_state FROM b
    WHERE member_state IS NOT NULL AND upper(member_state) NOT IN ('AL','AK','AZ','AR','CA','CO','CT','DE','DC','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY')
  UNION ALL SELECT row_id, file_batch_id, 'member_zip', 'pattern', member_zip FROM b
    WHERE member_zip IS NOT NULL AND NOT regexp_matches(member_zip, '^[0-9]{5}')
  UNION ALL SELECT row_id, file_batch_id, 'member_gender', 'choices', member_gender FROM b
    WHERE member_gender IS NOT NULL AND upper(member_gender) NOT IN ('M', 'F', 'U', 'O', 'T')
  UNION ALL SELECT row_id, file_batch_id, 'member_risk_score', 'type', member_risk_score FROM b
    WHERE member_risk_score IS NOT NULL AND NOT regexp_full_match(trim(member_risk_score), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
  UNION ALL SELECT row_id, file_batch_id, 'member_email', 'pattern', member_email FROM b
    WHERE member_email IS NOT NULL AND NOT regexp_matches(member_email, '^[^@ ]+@')
)
SELECT * FROM e
