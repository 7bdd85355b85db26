-- One row per landed file: path parts (landing/tenant/source/format/type/file), layout and
-- distinct line count; paths with fewer than six parts get NULL parts.
WITH f AS (
  SELECT file_path, string_split(file_path, '/') AS p, count(DISTINCT line_number) AS line_count
  FROM landing_line GROUP BY file_path
)
SELECT file_path,
  CASE WHEN len(p) >= 6 THEN p[2] END AS tenant,
  CASE WHEN len(p) >= 6 THEN p[3] END AS source,
  CASE WHEN len(p) >= 6 THEN p[4] END AS format,
  CASE WHEN len(p) >= 6 THEN p[5] END AS file_type,
  CASE WHEN len(p) >= 6 THEN lower(p[3] || '/' || p[5]) END AS layout,
  CAST(line_count AS BIGINT) AS line_count
FROM f
