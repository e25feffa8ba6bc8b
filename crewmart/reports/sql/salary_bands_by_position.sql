SELECT position_id, position_desc, count(*) AS headcount, min(salary) AS min_salary,
       quantile_cont(salary, 0.25) AS p25, quantile_cont(salary, 0.5) AS p50, quantile_cont(salary, 0.75) AS p75,
       max(salary) AS max_salary, avg(salary) AS mean_salary
FROM on_payroll LEFT JOIN dim_position USING (position_id)
GROUP BY position_id, position_desc
