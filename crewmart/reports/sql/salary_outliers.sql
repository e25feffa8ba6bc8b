WITH medians AS (
    SELECT position_id, list(salary ORDER BY salary)[(count(*) + 1) // 2] AS median_salary
    FROM on_payroll
    GROUP BY position_id
    HAVING count(*) >= 10
),
distances AS (SELECT *, abs(salary - median_salary) AS distance FROM on_payroll JOIN medians USING (position_id)),
spreads AS (
    SELECT position_id, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS median_deviation
    FROM distances
    GROUP BY position_id
)
SELECT emp_id, position_id, salary, median_salary, median_deviation, salary / median_salary AS ratio
FROM distances JOIN spreads USING (position_id)
WHERE median_deviation > 0 AND distance > 5 * median_deviation
