WITH old AS (FROM fact_employee QUALIFY count(*) OVER (PARTITION BY emp_id) = 1),
new AS (FROM staged WHERE sound QUALIFY count(*) OVER (PARTITION BY v_emp_id) = 1),
compared AS (
    SELECT old.emp_id, old.salary AS old_salary, v_salary AS new_salary,
           [test[1] FOR test IN [
               ('employee_name', old.employee_name IS DISTINCT FROM v_employee_name),
               ('sex', old.sex IS DISTINCT FROM v_sex),
               ('hire_date', old.hire_date IS DISTINCT FROM v_hire_date),
               ('position_desc', lower(rtrim(p.position_desc, ' ')) IS DISTINCT FROM f_position),
               ('department_desc', lower(rtrim(d.department_desc, ' ')) IS DISTINCT FROM f_department),
               ('shift_desc', lower(rtrim(s.shift_desc, ' ')) IS DISTINCT FROM f_shift),
               ('contract_type_desc', lower(rtrim(t.contract_type_desc, ' ')) IS DISTINCT FROM f_contract_type),
               ('marital_status_desc', lower(rtrim(m.marital_status_desc, ' ')) IS DISTINCT FROM f_marital_status),
               ('birth_date', old.birth_date IS DISTINCT FROM v_birth_date),
               ('citizenship_desc', lower(rtrim(c.citizenship_desc, ' ')) IS DISTINCT FROM f_citizenship),
               ('race_desc', lower(rtrim(r.race_desc, ' ')) IS DISTINCT FROM f_race),
               ('salary', old.salary IS DISTINCT FROM v_salary),
               ('termination_date', old.termination_date IS DISTINCT FROM v_termination_date),
               ('situation_id', old.situation_id IS DISTINCT FROM v_situation_id),
               ('termination_reason', old.termination_reason IS DISTINCT FROM v_termination_reason)
           ] IF test[2]] AS changed
    FROM old
    JOIN new ON v_emp_id = old.emp_id
    LEFT JOIN dim_position p ON p.position_id = old.position_id
    LEFT JOIN dim_department d ON d.department_id = old.department_id
    LEFT JOIN dim_shift s ON s.shift_id = old.shift_id
    LEFT JOIN dim_contract_type t ON t.contract_type_id = old.contract_type_id
    LEFT JOIN dim_marital_status m ON m.marital_status_id = old.marital_status_id
    LEFT JOIN dim_citizenship c ON c.citizenship_id = old.citizenship_id
    LEFT JOIN dim_race r ON r.race_id = old.race_id
)
SELECT emp_id, array_to_string(changed, ',') AS changed_fields, len(changed)::INTEGER AS changed_count,
       old_salary, new_salary
FROM compared
WHERE len(changed) > 0
