-- The staged rows as fact rows, with the lookup ids of the stored dimensions.
WITH keys AS (
    SELECT row_id,
           max(lookup_id) FILTER (dimension = 'marital_status') AS marital_status_id,
           max(lookup_id) FILTER (dimension = 'position') AS position_id,
           max(lookup_id) FILTER (dimension = 'department') AS department_id,
           max(lookup_id) FILTER (dimension = 'shift') AS shift_id,
           max(lookup_id) FILTER (dimension = 'citizenship') AS citizenship_id,
           max(lookup_id) FILTER (dimension = 'contract_type') AS contract_type_id,
           max(lookup_id) FILTER (dimension = 'race') AS race_id,
           count(lookup_id) FILTER (dimension <> 'situation') AS found
    FROM staged_mentions LEFT JOIN lookup_ids USING (dimension, member)
    GROUP BY row_id
)
SELECT row_id, v_emp_id AS emp_id, v_employee_name AS employee_name, v_sex AS sex, v_birth_date AS birth_date,
       keys.* EXCLUDE (row_id, found), v_salary AS salary, v_hire_date AS hire_date,
       v_termination_date AS termination_date, v_situation_id AS situation_id,
       v_termination_reason AS termination_reason, v_retention_days AS retention_days,
       sound, sound AND found = 7 AS loadable
FROM staged JOIN keys USING (row_id)
