-- One row per medication and ingredient (index 0 with NULL ingredient fields when none).
WITH m AS (
  SELECT resource_id, body, json_extract_string(body, '$.code.coding[0].code') AS code, json_extract_string(body, '$.form.text') AS form, json_extract_string(body, '$.batch.lotNumber') AS lot,
    json_extract(body, '$.ingredient[*]') AS ings
  FROM fhir_resource WHERE resource_type = 'Medication'
), x AS (
  SELECT resource_id, code, form, lot, unnest(ings) AS ing, unnest(range(1, len(ings) + 1)) AS idx FROM m
)
SELECT resource_id AS medication_id, CAST(idx AS INTEGER) AS ingredient_index, code, form, lot,
  coalesce(json_extract_string(ing, '$.itemCodeableConcept.text'), json_extract_string(ing, '$.itemReference.display')) AS ingredient,
  TRY_CAST(json_extract(ing, '$.strength.numerator.value') AS DOUBLE) AS strength
FROM x
UNION ALL
SELECT resource_id, 0, code, form, lot, NULL, NULL FROM m WHERE coalesce(len(ings), 0) = 0
