SELECT v_emp_id AS emp_id, count(*) AS staged_rows,
       count(DISTINCT [employee_name, sex, hire_date, position_id, position_desc, department_desc, shift_desc,
                       contract_type_desc, marital_status_desc, birth_date, citizenship_desc, race_desc, salary,
                       termination_date, situation_id, situation_desc, termination_reason]) AS versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id, coalesce(max(copies), 0) AS stored_rows,
       if(stored_rows > 0, 'aborts_merge', 'inserts_copies') AS effect
FROM staged LEFT JOIN (SELECT emp_id AS v_emp_id, count(*) AS copies FROM fact_employee GROUP BY 1) USING (v_emp_id)
WHERE v_emp_id IS NOT NULL
GROUP BY v_emp_id
HAVING count(*) > 1
