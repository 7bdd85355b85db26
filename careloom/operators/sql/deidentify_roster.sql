-- Contact placeholders, masked tax id, generalised dates and ages, and insurance dates
-- shifted around the effective date (June on: 30 days back, else 30 forward).
WITH b AS (
  SELECT *, CAST(insurance_effective_date AS DATE) AS eff, CAST(insurance_end_date AS DATE) AS endd,
         CASE WHEN month(CAST(insurance_effective_date AS DATE)) >= 6 THEN -30 ELSE 30 END AS off
  FROM beneficiary_stage
)
SELECT row_id,
  'First' || translate(member_id, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM') AS first_name,
  'Last' || translate(member_id, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM') AS last_name,
  CASE WHEN provider_org_tin IS NOT NULL THEN
    translate(substr(provider_org_tin, 1, 1), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM')
    || substr(provider_org_tin, 2, 2)
    || translate(substr(provider_org_tin, 4, 1), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM')
    || substr(provider_org_tin, 5, 2)
    || translate(substr(provider_org_tin, 7, 1), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM')
    || substr(provider_org_tin, 8, 2) END AS provider_org_tin,
  date_trunc('year', member_dob)::DATE AS birth_date,
  CAST(CASE WHEN 2024 - year(member_dob) > 89 THEN 90 ELSE 2024 - year(member_dob) END AS INTEGER) AS age,
  CASE WHEN member_deceased_date IS NULL THEN NULL
       WHEN year(member_deceased_date) > 2024 THEN make_date(year(member_deceased_date), 1, 1)
       ELSE make_date(year(member_deceased_date), 12, 31) END AS death_date,
  CAST(eff + off AS DATE) AS insurance_effective_date,
  CASE WHEN eff IS NOT NULL THEN CAST(endd + off AS DATE) END AS insurance_end_date
FROM b
