WITH sides AS (
    SELECT true AS is_staged, f_department AS department_desc, employed, v_salary AS salary, sound FROM staged
    UNION ALL
    SELECT false, lower(rtrim(department_desc, ' ')), termination_date = DATE '1900-01-01', salary, true
    FROM fact_employee LEFT JOIN dim_department USING (department_id)
),
paid AS (SELECT *, if(employed AND salary > 0 AND isfinite(salary), salary, 0) AS pay FROM sides)
SELECT department_desc,
       count(*) FILTER (is_staged) AS staged_rows, count(*) FILTER (NOT is_staged) AS stored_rows,
       count(*) FILTER (is_staged AND employed) AS staged_employed,
       count(*) FILTER (NOT is_staged AND employed) AS stored_employed,
       sum(if(is_staged, pay, 0)) AS staged_payroll, sum(if(is_staged, 0, pay)) AS stored_payroll,
       count(*) FILTER (NOT sound) AS staged_unsound
FROM paid
GROUP BY department_desc
