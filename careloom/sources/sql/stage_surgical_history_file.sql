-- Pipe-delimited surgical-history lines after the header record, fields by position.
WITH l AS (
  SELECT DISTINCT file_path, line_number, regexp_replace(line, '\r$', '') AS line
  FROM landing_line WHERE len(string_split(file_path, '/')) >= 6 AND string_split(file_path, '/')[5] = 'surgical_history'
), s AS (SELECT file_path, line_number, string_split(line, '|') AS v FROM l WHERE line_number > 1)
SELECT file_path, line_number,
  nullif(regexp_replace(v[1], '^\s+|\s+$', '', 'g'), '') AS apuid,
  nullif(regexp_replace(v[2], '^\s+|\s+$', '', 'g'), '') AS record_id,
  nullif(regexp_replace(v[3], '^\s+|\s+$', '', 'g'), '') AS patient_id,
  nullif(regexp_replace(v[4], '^\s+|\s+$', '', 'g'), '') AS patient_account_no,
  nullif(regexp_replace(v[5], '^\s+|\s+$', '', 'g'), '') AS encounter_id,
  nullif(regexp_replace(v[6], '^\s+|\s+$', '', 'g'), '') AS provider_npi,
  nullif(regexp_replace(v[7], '^\s+|\s+$', '', 'g'), '') AS reason,
  nullif(regexp_replace(v[8], '^\s+|\s+$', '', 'g'), '') AS surgical_date,
  nullif(regexp_replace(v[9], '^\s+|\s+$', '', 'g'), '') AS cpt_code
FROM s
