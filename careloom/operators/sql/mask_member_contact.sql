-- Names from the fully substituted member id, constant address, city and phone.
SELECT row_id,
  'First' || translate(member_id, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM') AS first_name,
  'Last' || translate(member_id, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', '7890123456NOPQRSTUVWXYZABCDEFGHIJKLM') AS last_name,
  CAST(NULL AS VARCHAR) AS middle_initial, '1 Main St' AS address_line_1, 'Anytown' AS city, '555-0100' AS phone,
  member_state AS state, member_zip AS zip
FROM beneficiary_stage
