-- Comma-separated, tilde-quoted vital lines after the header record (every field quoted).
WITH l AS (
  SELECT DISTINCT file_path, line_number, regexp_replace(line, '\r$', '') AS line
  FROM landing_line WHERE len(string_split(file_path, '/')) >= 6 AND string_split(file_path, '/')[3] = 'gap' AND string_split(file_path, '/')[5] = 'vital'
), s AS (SELECT file_path, line_number, regexp_extract_all(line, '~([^~]*)~', 1) AS v FROM l WHERE line_number > 1)
SELECT file_path, line_number,
  nullif(regexp_replace(v[1], '^\s+|\s+$', '', 'g'), '') AS row,
  nullif(regexp_replace(v[2], '^\s+|\s+$', '', 'g'), '') AS patient_first_name,
  nullif(regexp_replace(v[3], '^\s+|\s+$', '', 'g'), '') AS patient_last_name,
  nullif(regexp_replace(v[4], '^\s+|\s+$', '', 'g'), '') AS patient_dob,
  nullif(regexp_replace(v[5], '^\s+|\s+$', '', 'g'), '') AS external_patient_id,
  nullif(regexp_replace(v[6], '^\s+|\s+$', '', 'g'), '') AS external_practice_id,
  nullif(regexp_replace(v[7], '^\s+|\s+$', '', 'g'), '') AS vital_code,
  nullif(regexp_replace(v[8], '^\s+|\s+$', '', 'g'), '') AS vital_name,
  nullif(regexp_replace(v[9], '^\s+|\s+$', '', 'g'), '') AS date_performed,
  nullif(regexp_replace(v[10], '^\s+|\s+$', '', 'g'), '') AS value,
  nullif(regexp_replace(v[11], '^\s+|\s+$', '', 'g'), '') AS provider_npi,
  nullif(regexp_replace(v[12], '^\s+|\s+$', '', 'g'), '') AS practice_tin
FROM s
