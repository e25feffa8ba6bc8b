WITH cells AS (
    SELECT * FROM hr_staging UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT row_id, field_name,
       CASE WHEN raw_value IS NULL
            THEN if(field_name IN ('emp_id', 'situation_id')
                    OR ends_with(field_name, '_desc') AND field_name <> 'situation_desc', 'missing', NULL)
            WHEN list_contains(too_wide, field_name) THEN 'too_wide'
            WHEN CASE field_name WHEN 'emp_id' THEN v_emp_id IS NULL
                                 WHEN 'hire_date' THEN v_hire_date IS NULL
                                 WHEN 'birth_date' THEN v_birth_date IS NULL
                                 WHEN 'salary' THEN v_salary IS NULL
                                 WHEN 'termination_date' THEN v_termination_date IS NULL
                                 WHEN 'situation_id' THEN v_situation_id IS NULL
                 END THEN 'unreadable'
       END AS problem,
       raw_value
FROM cells JOIN staged USING (row_id)
WHERE problem IS NOT NULL
