SELECT v_emp_id AS emp_id, snapshot_date, record_id, v_employee_name AS employee_name, f_position AS position_desc,
       f_department AS department_desc, f_shift AS shift_desc, v_salary AS salary, v_hire_date AS hire_date,
       v_termination_date AS termination_date, v_situation_id AS situation_id, v_retention_days AS retention_days
FROM delivered
WHERE sound AND v_emp_id > 0
QUALIFY row_number() OVER (PARTITION BY v_emp_id ORDER BY snapshot_date DESC, received_at DESC, record_id DESC) = 1
