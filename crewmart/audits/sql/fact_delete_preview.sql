SELECT department_id, department_desc, count(*) AS stored_rows,
       count(*) FILTER (v_emp_id IS NULL) AS absent_rows,
       count(*) FILTER (v_emp_id IS NULL AND termination_date = DATE '1900-01-01') AS absent_employed,
       absent_rows / stored_rows AS absent_share
FROM fact_employee
LEFT JOIN (SELECT DISTINCT v_emp_id FROM staged) ON v_emp_id = emp_id
LEFT JOIN dim_department USING (department_id)
GROUP BY department_id, department_desc
