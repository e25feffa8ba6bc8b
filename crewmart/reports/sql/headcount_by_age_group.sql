SELECT department_id, age_group, department_desc, count(*) AS headcount,
       count(*) / sum(count(*)) OVER (PARTITION BY department_id) AS share
FROM computed_fact LEFT JOIN dim_department USING (department_id)
WHERE termination_date = DATE '1900-01-01'
GROUP BY department_id, age_group, department_desc
