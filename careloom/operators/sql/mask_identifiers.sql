-- Tax id positions 1, 4, 7 and plan id positions 2, 3, 5, 6, 8, 9 substituted through the
-- digit (+7 mod 10) and letter (13 on) map, then cut to 9 characters.
SELECT row_id,
  CASE WHEN provider_org_tin IS NOT NULL THEN
    translate(substr(provider_org_tin, 1, 1), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM')
    || substr(provider_org_tin, 2, 2)
    || translate(substr(provider_org_tin, 4, 1), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM')
    || substr(provider_org_tin, 5, 2)
    || translate(substr(provider_org_tin, 7, 1), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM')
    || substr(provider_org_tin, 8, 2) END AS provider_org_tin,
  CASE WHEN insurance_group_plan_id IS NOT NULL THEN
    substr(insurance_group_plan_id, 1, 1)
    || translate(substr(insurance_group_plan_id, 2, 2), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM')
    || substr(insurance_group_plan_id, 4, 1)
    || translate(substr(insurance_group_plan_id, 5, 2), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM')
    || substr(insurance_group_plan_id, 7, 1)
    || translate(substr(insurance_group_plan_id, 8, 2), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM') END
    AS insurance_group_plan_id
FROM beneficiary_stage
