-- Fixed-width identifier-crosswalk lines (type ZC9), one row per (file, line number).
WITH l AS (
  SELECT DISTINCT file_path, line_number, regexp_replace(line, '\r$', '') AS line,
         string_split(file_path, '/') AS p
  FROM landing_line WHERE string_split(file_path, '/')[5] = 'ZC9' AND len(string_split(file_path, '/')) >= 6
), f AS (
  SELECT file_path, line_number, p[2] AS tenant, p[-1] AS file_batch_id,
    nullif(regexp_replace(substr(line, 1, 1), '^[\s~]+|[\s~]+$', '', 'g'), '') AS hicn_mbi_xref_ind,
    nullif(regexp_replace(substr(line, 2, 11), '^[\s~]+|[\s~]+$', '', 'g'), '') AS crnt_num,
    nullif(regexp_replace(substr(line, 13, 11), '^[\s~]+|[\s~]+$', '', 'g'), '') AS prvs_num,
    nullif(regexp_replace(substr(line, 24, 10), '^[\s~]+|[\s~]+$', '', 'g'), '') AS d1,
    nullif(regexp_replace(substr(line, 34, 10), '^[\s~]+|[\s~]+$', '', 'g'), '') AS d2,
    nullif(regexp_replace(substr(line, 44, 12), '^[\s~]+|[\s~]+$', '', 'g'), '') AS bene_rrb_num
  FROM l
)
SELECT file_path, line_number, tenant, file_batch_id, hicn_mbi_xref_ind, crnt_num, prvs_num,
  CASE WHEN regexp_full_match(d1, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(d1 AS DATE) END AS prvs_id_efctv_dt,
  CASE WHEN regexp_full_match(d2, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(d2 AS DATE) END AS prvs_id_obslt_dt,
  bene_rrb_num
FROM f
