SELECT emp_id, row_number() OVER person::INTEGER AS employment_no, lag(emp_id) OVER person AS previous_emp_id,
       hire_date,
       (hire_date - lag(if(termination_date > DATE '1900-01-01', termination_date, NULL)) OVER person)::INTEGER
           AS gap_days,
       coalesce(lag(termination_date > DATE '1900-01-01' AND situation_id = 4 AND retention_days BETWEEN 0 AND 59)
                OVER person, false) AS previous_bad_hire
FROM (FROM fact_employee QUALIFY count(*) OVER (PARTITION BY emp_id) = 1)
WHERE emp_id > 0 AND trim(employee_name, ' ') <> '' AND birth_date > DATE '1900-01-01' AND hire_date > DATE '1900-01-01'
WINDOW person AS (PARTITION BY lower(rtrim(employee_name, ' ')), birth_date ORDER BY hire_date, emp_id)
QUALIFY employment_no > 1
