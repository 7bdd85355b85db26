-- Code of each distinct vital name: the first vital code (by code_key) whose display, without
-- spaces and case, contains the name cut at its first '('.
WITH n AS (SELECT DISTINCT vitals_name FROM vital_feed),
k AS (SELECT vitals_name, nullif(lower(regexp_replace(split_part(vitals_name, '(', 1), '\s+', '', 'g')), '') AS key FROM n),
v AS (SELECT code_key, code, lower(regexp_replace(display, '\s+', '', 'g')) AS d FROM value_set WHERE category = 'vital')
SELECT k.vitals_name, arg_min(v.code, v.code_key) AS code
FROM k LEFT JOIN v ON k.key IS NOT NULL AND contains(v.d, k.key)
GROUP BY k.vitals_name
