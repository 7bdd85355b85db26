-- Spans of enrolment, counted day by day: the days of a member that any row covers,
-- numbered without gaps, differ from their number by a constant within a span.
WITH rows AS (
    SELECT tenant_id, trim(member_id) AS member_id, payer,
        try_strptime(trim(start_date), '%Y%m%d')::date AS starts,
        try_strptime(trim(disenrollment_date), '%Y%m%d')::date AS ends,
        coalesce(trim(disenrollment_date), '') = '' AS still_open
    FROM hedis_stage
    WHERE feed = 'enrolment' AND trim(member_id) <> ''
),
usable AS (
    SELECT * FROM rows
    WHERE starts IS NOT NULL AND (still_open OR ends >= starts)
),
days AS (
    SELECT DISTINCT tenant_id, member_id, unnest(generate_series(starts, coalesce(ends, DATE '2040-01-01'), INTERVAL 1 DAY))::date AS day
    FROM usable
),
spans AS (
    SELECT tenant_id, member_id, min(day) AS first_day, max(day) AS last_day
    FROM (SELECT *, day - row_number() OVER (PARTITION BY tenant_id, member_id ORDER BY day)::integer AS span FROM days)
    GROUP BY tenant_id, member_id, span
)
SELECT s.tenant_id, s.member_id, s.first_day AS start_date,
    CASE WHEN NOT bool_or(u.still_open) THEN s.last_day END AS end_date,
    coalesce(list_sort(list(DISTINCT trim(u.payer)) FILTER (trim(u.payer) <> '')), []) AS payers
FROM spans s
JOIN usable u ON u.tenant_id IS NOT DISTINCT FROM s.tenant_id AND u.member_id = s.member_id AND u.starts BETWEEN s.first_day AND s.last_day
GROUP BY s.tenant_id, s.member_id, s.first_day, s.last_day
