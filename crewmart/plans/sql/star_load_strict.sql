WITH counted (check_name, violations) AS (
    SELECT 'malformed', count(*) FROM split_lines WHERE NOT well_formed
    UNION ALL SELECT 'missing', count(first_missing) FROM file_records
    UNION ALL SELECT 'too_wide', count(too_wide[1]) FROM file_records
    UNION ALL SELECT 'unreadable', count(first_unreadable) FROM file_records
    UNION ALL
    SELECT 'repeated_emp_id', count(*)
    FROM file_records
    WHERE v_emp_id IN (SELECT v_emp_id FROM file_records GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'position_conflict', count(*)
    FROM file_records
    WHERE f_position <> 'accountant i'
      AND f_position IN (SELECT f_position FROM file_records GROUP BY 1 HAVING count(DISTINCT f_department) > 1)
    UNION ALL
    SELECT 'unknown_situation', count(v_situation_id)
    FROM file_records
    WHERE v_situation_id NOT IN (FROM file_situation_ids)
),
judged AS (SELECT *, violations <= if(check_name = 'malformed', 10, 0) AS passed FROM counted)
SELECT *, bool_and(passed) OVER () AS published FROM judged
