-- Fixed-width quality-program diagnosis lines (source ncqa_hedis, type diag).
WITH l AS (
  SELECT DISTINCT file_path, line_number, regexp_replace(line, '\r$', '') AS line, string_split(file_path, '/') AS p
  FROM landing_line
  WHERE len(string_split(file_path, '/')) >= 6 AND string_split(file_path, '/')[3] = 'ncqa_hedis'
    AND string_split(file_path, '/')[5] = 'diag'
), f AS (
  SELECT file_path, line_number, p[-1] AS batch_id,
    nullif(regexp_replace(substr(line, 1, 16), '^\s+|\s+$', '', 'g'), '') AS member_id,
    nullif(regexp_replace(substr(line, 17, 8), '^\s+|\s+$', '', 'g'), '') AS sd,
    nullif(regexp_replace(substr(line, 25, 20), '^\s+|\s+$', '', 'g'), '') AS diagnosis_code,
    nullif(regexp_replace(substr(line, 45, 1), '^\s+|\s+$', '', 'g'), '') AS diagnosis_flag,
    nullif(regexp_replace(substr(line, 46, 8), '^\s+|\s+$', '', 'g'), '') AS ed,
    nullif(regexp_replace(substr(line, 54, 20), '^\s+|\s+$', '', 'g'), '') AS attribute
  FROM l
)
SELECT file_path, line_number, batch_id, member_id,
  CASE WHEN regexp_full_match(sd, '\d{8}') THEN TRY_CAST(substr(sd, 1, 4) || '-' || substr(sd, 5, 2) || '-' || substr(sd, 7, 2) AS DATE) END AS start_date,
  diagnosis_code, diagnosis_flag,
  CASE WHEN regexp_full_match(ed, '\d{8}') THEN TRY_CAST(substr(ed, 1, 4) || '-' || substr(ed, 5, 2) || '-' || substr(ed, 7, 2) AS DATE) END AS end_date,
  attribute
FROM f
