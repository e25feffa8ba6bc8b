WITH charged AS (
    SELECT coalesce(p.department_id, f.department_id) AS department_id, position_id, salary,
           coalesce(p.department_id <> f.department_id, false) AS lent
    FROM on_payroll f LEFT JOIN dim_position p USING (position_id)
)
SELECT 'position' AS line_level, department_id, position_id, count(*) AS headcount, sum(salary) AS payroll,
       count(*) FILTER (lent) AS lent_out,
       sum(salary) / sum(sum(salary)) OVER (PARTITION BY department_id) AS parent_share
FROM charged
GROUP BY department_id, position_id
UNION ALL
SELECT 'department', department_id, NULL, count(*), sum(salary), count(*) FILTER (lent),
       sum(salary) / sum(sum(salary)) OVER ()
FROM charged
GROUP BY department_id
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(salary), count(*) FILTER (lent), 1 FROM charged HAVING count(*) > 0
