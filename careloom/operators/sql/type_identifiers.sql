-- Identifiers of incoming Patient entries; untyped ones typed from their system
-- ('us-ssn' SS, 'us-npi' NPI, 'tax' TAX, else RI).
WITH e AS (
  SELECT bundle_id, unnest(json_extract(body, '$.entry[*]')) AS entry,
         unnest(range(1, CAST(json_array_length(body, '$.entry') AS BIGINT) + 1)) AS position
  FROM inbound_bundle
), r AS (
  SELECT bundle_id, position, CASE WHEN json_exists(entry, '$.resource') THEN json_extract(entry, '$.resource') ELSE entry END AS res FROM e
), p AS (
  SELECT bundle_id, position, json_extract(res, '$.identifier[*]') AS ids FROM r WHERE json_extract_string(res, '$.resourceType') = 'Patient'
), i AS (
  SELECT bundle_id, position, unnest(ids) AS ident, unnest(range(1, len(ids) + 1)) AS identifier_index FROM p
)
SELECT bundle_id, CAST(position AS INTEGER) AS position, CAST(identifier_index AS INTEGER) AS identifier_index,
  json_extract_string(ident, '$.system') AS system, json_extract_string(ident, '$.value') AS value,
  coalesce(nullif(trim(json_extract_string(ident, '$.type.coding[0].code')), ''),
    CASE WHEN lower(json_extract_string(ident, '$.system')) LIKE '%us-ssn%' THEN 'SS'
         WHEN lower(json_extract_string(ident, '$.system')) LIKE '%us-npi%' THEN 'NPI'
         WHEN lower(json_extract_string(ident, '$.system')) LIKE '%tax%' THEN 'TAX' ELSE 'RI' END) AS type_code
FROM i
