-- Create and update events of the routed types, one row per trace id.
SELECT DISTINCT trace_id, tenant_id, resource_type, resource_id, ts
FROM change_event
WHERE lower(trim(event_type)) IN ('create', 'update')
  AND resource_type IN ('Patient', 'Encounter', 'Observation', 'Condition', 'Claim', 'Coverage')
