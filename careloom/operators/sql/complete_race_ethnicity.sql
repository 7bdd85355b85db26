-- Race categories of stored patients ('UNK' when none) and race text: the extension text
-- when non-blank, else the single category's display, else 'mixed' for several.
WITH p AS (
  SELECT resource_id,
    list_filter(json_extract(body, '$.extension[*]'), lambda e: json_extract_string(e, '$.url') LIKE '%us-core-race')[1] AS race
  FROM fhir_resource WHERE resource_type = 'Patient'
), c AS (
  SELECT resource_id,
    list_filter(json_extract(race, '$.extension[*]'), lambda x: json_extract_string(x, '$.url') = 'ombCategory') AS cats,
    list_filter(json_extract(race, '$.extension[*]'), lambda x: json_extract_string(x, '$.url') = 'text')[1] ->> '$.valueString' AS txt
  FROM p
)
SELECT resource_id,
  CASE WHEN coalesce(len(cats), 0) = 0 THEN ['UNK'] ELSE list_transform(cats, lambda x: x ->> '$.valueCoding.code') END AS categories,
  CASE WHEN trim(txt) <> '' THEN txt
       WHEN len(cats) = 1 THEN cats[1] ->> '$.valueCoding.display'
       WHEN len(cats) > 1 THEN 'mixed' END AS race_text
FROM c
