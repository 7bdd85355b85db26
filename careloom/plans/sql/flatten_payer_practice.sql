-- One payer-practice affiliation per practice: latest last_updated, then largest resource id.
WITH a AS (
  SELECT coalesce(nullif(json_extract_string(body, '$.participatingOrganization.id'), ''), nullif(string_split(json_extract_string(body, '$.participatingOrganization.reference'), '/')[-1], '')) AS practice_id, coalesce(nullif(json_extract_string(body, '$.organization.id'), ''), nullif(string_split(json_extract_string(body, '$.organization.reference'), '/')[-1], '')) AS payer_id, resource_id AS affiliation_id,
    CAST(json_extract(body, '$.active') AS BOOLEAN) AS active, (CASE WHEN regexp_full_match(substr(trim(json_extract_string(body, '$.period.start')), 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(trim(json_extract_string(body, '$.period.start')), 1, 10) AS DATE) END) AS period_start,
    row_number() OVER (PARTITION BY coalesce(nullif(json_extract_string(body, '$.participatingOrganization.id'), ''), nullif(string_split(json_extract_string(body, '$.participatingOrganization.reference'), '/')[-1], '')) ORDER BY last_updated DESC, resource_id DESC) AS k
  FROM fhir_resource WHERE resource_type = 'OrganizationAffiliation'
)
SELECT practice_id, payer_id, affiliation_id, active, period_start FROM a WHERE k = 1
