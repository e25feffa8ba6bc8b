SELECT v_emp_id AS emp_id, record_id, f_department AS department_desc, v_hire_date AS hire_date,
       v_termination_date AS termination_date, v_retention_days AS retention_days,
       (received_at::DATE - v_termination_date)::INTEGER AS reporting_days
FROM delivered
WHERE v_emp_id > 0 AND v_situation_id = 4
  AND v_termination_date > DATE '1900-01-01' AND v_retention_days BETWEEN 0 AND 59
QUALIFY row_number() OVER (PARTITION BY v_emp_id ORDER BY received_at, record_id) = 1
