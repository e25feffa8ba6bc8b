WITH judged AS (
    SELECT line_id, file_name, line_no,
           CASE WHEN first_missing IS NOT NULL THEN ['missing', first_missing]
                WHEN len(too_wide) > 0 THEN ['too_wide', too_wide[1]]
                WHEN first_unreadable IS NOT NULL THEN ['unreadable', first_unreadable]
                WHEN count(*) OVER (PARTITION BY v_emp_id, sound) > 1 THEN ['repeated_emp_id', 'emp_id']
                WHEN v_situation_id NOT IN (FROM file_situation_ids) THEN ['unknown_situation', 'situation_id']
           END AS fault
    FROM file_records
)
SELECT line_id, file_name, line_no, fault[1] AS reason, fault[2] AS field_name FROM judged WHERE fault IS NOT NULL
UNION ALL
SELECT line_id, file_name, line_no, 'malformed', NULL FROM split_lines WHERE NOT well_formed
