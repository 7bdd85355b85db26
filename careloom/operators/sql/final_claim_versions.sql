-- Versions of adjusted claims, by walking the links from every claim in both directions.
WITH RECURSIVE links AS (
    SELECT DISTINCT tenant_id, claim_id, trim(previous_claim_id) AS previous_id
    FROM medical_claim_stage
    WHERE trim(previous_claim_id) <> '' AND trim(previous_claim_id) <> claim_id
),
steps AS (
    SELECT tenant_id, claim_id AS here, previous_id AS there FROM links
    UNION
    SELECT tenant_id, previous_id, claim_id FROM links
),
claims AS (
    SELECT tenant_id, claim_id, coalesce(bool_or(lower(trim(claim_disposition)) = 'void'), false) AS voided
    FROM medical_claim_stage GROUP BY ALL
),
reached AS (
    SELECT tenant_id, claim_id, claim_id AS other FROM claims
    UNION
    SELECT r.tenant_id, r.claim_id, s.there FROM reached r JOIN steps s ON s.tenant_id = r.tenant_id AND s.here = r.other
),
named AS (
    SELECT DISTINCT tenant_id, previous_id FROM links
)
SELECT c.tenant_id, c.claim_id, min(o.claim_id) AS family_id,
    n.previous_id IS NOT NULL AS superseded, c.voided, n.previous_id IS NULL AND NOT c.voided AS is_final
FROM claims c
JOIN reached r ON r.tenant_id = c.tenant_id AND r.claim_id = c.claim_id
JOIN claims o ON o.tenant_id = r.tenant_id AND o.claim_id = r.other
LEFT JOIN named n ON n.tenant_id = c.tenant_id AND n.previous_id = c.claim_id
GROUP BY c.tenant_id, c.claim_id, c.voided, n.previous_id
