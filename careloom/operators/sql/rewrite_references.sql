-- First-level references of incoming entries resolved to the entry of the same bundle they
-- name: urn:uuid ids (bare or after Type/) by entry id, identifier-only ones by the first
-- Patient entry with an identifier of equal system and value.
WITH e AS (
  SELECT bundle_id, unnest(json_extract(body, '$.entry[*]')) AS entry,
         unnest(range(1, CAST(json_array_length(body, '$.entry') AS BIGINT) + 1)) AS position
  FROM inbound_bundle
), r AS (
  SELECT bundle_id, position, CASE WHEN json_exists(entry, '$.resource') THEN json_extract(entry, '$.resource') ELSE entry END AS res FROM e
), refs AS (
  SELECT bundle_id, position, f.field, json_extract(res, '$.' || f.field) AS ref
  FROM r, (VALUES ('subject'), ('patient'), ('beneficiary'), ('provider'), ('managingOrganization')) f(field)
  WHERE json_extract(res, '$.' || f.field) IS NOT NULL AND json_type(json_extract(res, '$.' || f.field)) <> 'NULL'
), ids AS (
  SELECT bundle_id, json_extract_string(res, '$.id') AS temp_id, min(position) AS pos FROM r GROUP BY ALL
), pids AS (
  SELECT bundle_id, json_extract_string(x, '$.system') AS s, json_extract_string(x, '$.value') AS v, min(position) AS pos
  FROM (SELECT bundle_id, position, unnest(json_extract(res, '$.identifier[*]')) AS x FROM r
        WHERE json_extract_string(res, '$.resourceType') = 'Patient') GROUP BY ALL
), j AS (
  SELECT refs.bundle_id, refs.position, refs.field, json_extract_string(ref, '$.reference') AS reference,
    CASE WHEN json_extract_string(ref, '$.reference') IS NOT NULL THEN ids.pos ELSE pids.pos END AS target
  FROM refs
  LEFT JOIN ids ON ids.bundle_id = refs.bundle_id
    AND ids.temp_id = nullif(regexp_extract(json_extract_string(ref, '$.reference'), '(urn:uuid:.*)$', 1), '')
  LEFT JOIN pids ON pids.bundle_id = refs.bundle_id AND pids.s = json_extract_string(ref, '$.identifier.system')
    AND pids.v = json_extract_string(ref, '$.identifier.value')
)
SELECT bundle_id, CAST(position AS INTEGER) AS position, field, reference, target IS NOT NULL AS resolved,
  CAST(target AS INTEGER) AS target_position
FROM j
