WITH tested AS (
    SELECT emp_id,
           termination_date > DATE '1900-01-01' AND termination_date < hire_date AS left_before_hire,
           birth_date > DATE '1900-01-01' AND hire_date > DATE '1900-01-01'
               AND floor((hire_date - birth_date) / 365.25) < 15 AS hired_under_15,
           birth_date = DATE '1900-01-01' OR hire_date = DATE '1900-01-01' AS placeholder_date,
           situation_id = 4 AND termination_date = DATE '1900-01-01' AS fired_but_employed,
           salary <= 0 AS salary_not_positive,
           f.department_id <> p.department_id AS department_differs
    FROM fact_employee f LEFT JOIN dim_position p USING (position_id)
)
SELECT emp_id, issue, count(*) AS row_count
FROM tested UNPIVOT (fires FOR issue IN (COLUMNS(* EXCLUDE (emp_id))))
WHERE fires
GROUP BY ALL
