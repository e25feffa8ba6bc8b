SELECT f.emp_id, f.termination_date, snapshot_date, (f.termination_date - snapshot_date)::INTEGER AS days_before,
       f_position AS position_desc, f_department AS department_desc, v_salary AS salary
FROM (
    SELECT DISTINCT emp_id, termination_date
    FROM fact_employee
    WHERE emp_id > 0 AND termination_date > DATE '1900-01-01'
) f
ASOF LEFT JOIN effective e ON e.v_emp_id = f.emp_id AND f.termination_date > e.snapshot_date
