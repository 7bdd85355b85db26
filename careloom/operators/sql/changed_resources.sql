-- Distinct resources to refresh from create/update change events; copies count once.
SELECT tenant_id, resource_type, resource_id, owner_type, owner_id, max(ts) AS last_ts,
       count(DISTINCT trace_id) AS event_count
FROM change_event
WHERE event = 'resource.changed' AND lower(trim(event_type)) IN ('create', 'update')
GROUP BY tenant_id, resource_type, resource_id, owner_type, owner_id
