-- One row per patient and contact (index 0 when none): typed identifiers, month-cut dates,
-- first address, first race category; no names.
WITH p AS (
  SELECT resource_id, (list_filter(json_extract(body, '$.identifier[*]'), lambda x: list_contains(json_extract_string(x, '$.type.coding[*].code'), 'RI'))[1] ->> '$.value') AS member_id, (list_filter(json_extract(body, '$.identifier[*]'), lambda x: list_contains(json_extract_string(x, '$.type.coding[*].code'), 'SN'))[1] ->> '$.value') AS subscriber_id, (list_filter(json_extract(body, '$.identifier[*]'), lambda x: list_contains(json_extract_string(x, '$.type.coding[*].code'), 'MB'))[1] ->> '$.value') AS member_mbi,
    (list_filter(json_extract(body, '$.identifier[*]'), lambda x: list_contains(json_extract_string(x, '$.type.coding[*].code'), 'MA'))[1] ->> '$.value') AS medicaid_id, CAST(json_extract(body, '$.active') AS BOOLEAN) AS active, json_extract_string(body, '$.gender') AS gender,
    date_trunc('month', (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.birthDate')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.birthDate')), 1, 10) AS DATE) END))::DATE AS birth_month, date_trunc('month', (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.deceasedDateTime')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.deceasedDateTime')), 1, 10) AS DATE) END))::DATE AS deceased_month,
    json_extract_string(body, '$.address[0].city') AS city, json_extract_string(body, '$.address[0].state') AS state, json_extract_string(body, '$.address[0].postalCode') AS zip,
    (list_filter(
       json_extract(list_filter(json_extract(body, '$.extension[*]'), lambda e: json_extract_string(e, '$.url') LIKE '%us-core-race')[1], '$.extension[*]'),
       lambda x: json_extract_string(x, '$.url') = 'ombCategory')[1] ->> '$.valueCoding.code') AS race_code,
    coalesce(nullif(json_extract_string(body, '$.managingOrganization.id'), ''), nullif(string_split(json_extract_string(body, '$.managingOrganization.reference'), '/')[-1], '')) AS practice_id,
    json_extract(body, '$.contact[*]') AS contacts
  FROM fhir_resource WHERE resource_type = 'Patient'
), x AS (
  SELECT *, unnest(contacts) AS contact, unnest(range(1, len(contacts) + 1)) AS idx FROM p
)
SELECT resource_id AS patient_id, CAST(idx AS INTEGER) AS contact_index, member_id, subscriber_id, member_mbi, medicaid_id,
  active, gender, birth_month, deceased_month, city, state, zip, race_code, practice_id,
  json_extract_string(contact, '$.relationship[0].coding[0].code') AS contact_relationship
FROM x
UNION ALL
SELECT resource_id, 0, member_id, subscriber_id, member_mbi, medicaid_id, active, gender, birth_month, deceased_month,
  city, state, zip, race_code, practice_id, NULL
FROM p WHERE coalesce(len(contacts), 0) = 0
