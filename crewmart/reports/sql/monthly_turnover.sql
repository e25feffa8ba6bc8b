WITH months AS (
    SELECT department_id,
           unnest(generate_series(date_trunc('month', min(hire_date)), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM employments
    GROUP BY department_id
),
counted AS (
    SELECT department_id, month_start,
           count(*) FILTER (hire_date < month_start AND NOT (has_left AND termination_date < month_start)) AS opening,
           count(*) FILTER (date_trunc('month', hire_date) = month_start) AS hires,
           count(*) FILTER (has_left AND date_trunc('month', termination_date) = month_start) AS leavers
    FROM months JOIN employments USING (department_id)
    GROUP BY department_id, month_start
)
SELECT *, opening + hires - leavers AS closing, leavers / nullif((opening + closing) / 2, 0) AS turnover_rate
FROM counted
