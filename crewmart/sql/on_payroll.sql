-- The employed with a usable salary.
SELECT * FROM fact_employee WHERE termination_date = DATE '1900-01-01' AND salary > 0 AND isfinite(salary)
