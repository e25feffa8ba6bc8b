-- The rows of all stored dimensions, with their folded descriptions.
SELECT *, lower(rtrim(member_desc, ' ')) AS member
FROM (
    SELECT 'department', department_id, department_desc FROM dim_department
    UNION ALL SELECT 'position', position_id, position_desc FROM dim_position
    UNION ALL SELECT 'marital_status', marital_status_id, marital_status_desc FROM dim_marital_status
    UNION ALL SELECT 'shift', shift_id, shift_desc FROM dim_shift
    UNION ALL SELECT 'race', race_id, race_desc FROM dim_race
    UNION ALL SELECT 'situation', situation_id, situation_desc FROM dim_situation
    UNION ALL SELECT 'citizenship', citizenship_id, citizenship_desc FROM dim_citizenship
    UNION ALL SELECT 'contract_type', contract_type_id, contract_type_desc FROM dim_contract_type
) AS stacked (dimension, member_id, member_desc)
