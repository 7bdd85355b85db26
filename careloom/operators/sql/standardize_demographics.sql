-- Standard gender, race, deceased flag and marital status codes per roster row.
WITH b AS (
  SELECT row_id,
    upper(nullif(regexp_replace(member_gender, '^\s+|\s+$', '', 'g'), '')) AS g,
    upper(nullif(regexp_replace(member_race_code, '^\s+|\s+$', '', 'g'), '')) AS r,
    upper(nullif(regexp_replace(member_deceased_flag, '^\s+|\s+$', '', 'g'), '')) AS d,
    upper(nullif(regexp_replace(member_marital_status, '^\s+|\s+$', '', 'g'), '')) AS m
  FROM beneficiary_stage
)
SELECT row_id,
  CASE WHEN left(g, 1) IN ('M', '1') THEN 'male' WHEN left(g, 1) IN ('F', '2') THEN 'female'
       WHEN left(g, 1) IN ('T', 'O') THEN 'other' ELSE 'unknown' END AS gender,
  CASE WHEN r IN ('1', '2', '3', '4', '5', '6') THEN r END AS race_code,
  coalesce(d LIKE 'Y%' OR d LIKE 'T%' OR d = '1', false) AS deceased,
  CASE WHEN m IN ('M', 'MARRIED') THEN 'M' WHEN m IN ('S', 'SINGLE') THEN 'U' WHEN m = 'D' THEN 'D'
       WHEN m = 'W' THEN 'W' ELSE 'UNK' END AS marital_status
FROM b
