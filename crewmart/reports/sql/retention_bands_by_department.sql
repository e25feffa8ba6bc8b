SELECT department_id, retention_days_group, department_desc, count(*) AS employees,
       count(*) / sum(count(*)) OVER (PARTITION BY department_id) AS share,
       avg(retention_days) FILTER (retention_days_group <> 'Still Employeed') AS mean_retention_days
FROM computed_fact LEFT JOIN dim_department USING (department_id)
GROUP BY department_id, retention_days_group, department_desc
