SELECT emp_id, employee_name, sex, birth_date, salary, hire_date, termination_date, retention_days,
       d.department_desc, position_desc, marital_status_desc, shift_desc, race_desc, situation_desc,
       citizenship_desc, contract_type_desc, shift_start_time, shift_end_time,
       home.department_desc AS position_department_desc,
       year(nullif(hire_date, DATE '1900-01-01'))::INTEGER AS hire_year
FROM fact_employee f
LEFT JOIN dim_department d ON d.department_id = f.department_id
LEFT JOIN dim_position p USING (position_id)
LEFT JOIN dim_department home ON home.department_id = p.department_id
LEFT JOIN dim_marital_status USING (marital_status_id)
LEFT JOIN dim_shift USING (shift_id)
LEFT JOIN dim_race USING (race_id)
LEFT JOIN dim_situation USING (situation_id)
LEFT JOIN dim_citizenship USING (citizenship_id)
LEFT JOIN dim_contract_type USING (contract_type_id)
