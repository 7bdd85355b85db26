-- Birth date to January 1, age in whole years to 2024-12-31 with ages over 89 as 90,
-- death date to January 1 after 2024, else December 31 of the death year.
SELECT row_id,
  date_trunc('year', member_dob)::DATE AS birth_date,
  CAST(CASE WHEN 2024 - year(member_dob) > 89 THEN 90 ELSE 2024 - year(member_dob) END AS INTEGER) AS age,
  CASE WHEN member_deceased_date IS NULL THEN NULL
       WHEN year(member_deceased_date) > 2024 THEN make_date(year(member_deceased_date), 1, 1)
       ELSE make_date(year(member_deceased_date), 12, 31) END AS death_date
FROM beneficiary_stage
