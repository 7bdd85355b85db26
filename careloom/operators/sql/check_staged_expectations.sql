-- Expectation report per staged claim batch: not-null (blank is null), gender regex,
-- zip length and row count bounds.
WITH a AS (
  SELECT file_batch_id,
    count(*) FILTER (WHERE nullif(regexp_replace(claim_id, '^\s+|\s+$', '', 'g'), '') IS NULL) AS e0,
    count(*) FILTER (WHERE nullif(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '') IS NULL) AS e1,
    count(*) FILTER (WHERE nullif(regexp_replace(claim_start_date, '^\s+|\s+$', '', 'g'), '') IS NULL) AS e2,
    count(*) FILTER (WHERE nullif(regexp_replace(service_start_date, '^\s+|\s+$', '', 'g'), '') IS NULL) AS e3,
    count(*) FILTER (WHERE nullif(regexp_replace(line_number, '^\s+|\s+$', '', 'g'), '') IS NULL) AS e4,
    count(*) FILTER (WHERE member_gender IS NOT NULL AND NOT regexp_matches(member_gender, '^(M|F|U)$')) AS e5,
    count(*) FILTER (WHERE member_zip IS NOT NULL AND length(member_zip) <> 5) AS e6,
    CASE WHEN count(*) BETWEEN 1 AND 1000000 THEN 0 ELSE count(*) END AS e7
  FROM medical_claim_stage GROUP BY file_batch_id
), r AS (
  SELECT file_batch_id, 'not_null' AS "check", 'claim_id' AS column_name, e0 AS unexpected FROM a
  UNION ALL SELECT file_batch_id, 'not_null', 'member_id', e1 FROM a
  UNION ALL SELECT file_batch_id, 'not_null', 'claim_start_date', e2 FROM a
  UNION ALL SELECT file_batch_id, 'not_null', 'service_start_date', e3 FROM a
  UNION ALL SELECT file_batch_id, 'not_null', 'line_number', e4 FROM a
  UNION ALL SELECT file_batch_id, 'regex', 'member_gender', e5 FROM a
  UNION ALL SELECT file_batch_id, 'length_equals', 'member_zip', e6 FROM a
  UNION ALL SELECT file_batch_id, 'row_count_between', '*', e7 FROM a
)
SELECT file_batch_id, "check", column_name, CAST(unexpected AS BIGINT) AS unexpected, unexpected = 0 AS success FROM r
