-- The fact rows with usable dates that had begun by 2025-06-30.
SELECT *, termination_date BETWEEN hire_date AND DATE '2025-06-30' AS has_left
FROM fact_employee
WHERE hire_date > DATE '1900-01-01' AND hire_date <= DATE '2025-06-30'
  AND (termination_date = DATE '1900-01-01' OR termination_date >= hire_date)
