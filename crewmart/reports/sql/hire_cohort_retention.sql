SELECT date_trunc('quarter', hire_date)::DATE AS cohort, horizon_days, count(*) AS hires,
       count(*) FILTER (hire_date + horizon_days <= DATE '2025-06-30') AS eligible,
       count(*) FILTER (hire_date + horizon_days <= DATE '2025-06-30'
                        AND termination_date NOT BETWEEN hire_date AND hire_date + horizon_days - 1) AS stayed,
       stayed / nullif(eligible, 0) AS retention_rate
FROM (SELECT *, unnest([60, 365]) AS horizon_days FROM employments)
GROUP BY 1, 2
