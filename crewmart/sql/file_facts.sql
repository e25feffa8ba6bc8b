-- The sound records of the archived files whose number is not repeated, as fact rows in words.
SELECT v_emp_id AS emp_id, v_employee_name AS employee_name, v_sex AS sex, v_birth_date AS birth_date,
       f_marital_status AS marital_status_desc, f_position AS position_desc, f_department AS department_desc,
       f_shift AS shift_desc, f_citizenship AS citizenship_desc, f_contract_type AS contract_type_desc,
       f_race AS race_desc, v_salary AS salary, v_hire_date AS hire_date, v_termination_date AS termination_date,
       v_situation_id AS situation_id, v_termination_reason AS termination_reason, v_retention_days AS retention_days
FROM file_records
WHERE sound
QUALIFY count(*) OVER (PARTITION BY v_emp_id) = 1
