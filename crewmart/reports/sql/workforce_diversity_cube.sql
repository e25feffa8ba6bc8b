WITH employed AS (
    SELECT department_id, upper(rtrim(sex, ' ')) AS sex, race_id, citizenship_id
    FROM fact_employee
    WHERE termination_date = DATE '1900-01-01'
)
SELECT grouping(department_id, sex, race_id, citizenship_id)::INTEGER AS rolled_up,
       department_id, sex, race_id, citizenship_id,
       count(*) AS headcount, count(*) / (SELECT count(*) FROM employed) AS share
FROM employed
GROUP BY CUBE (department_id, sex, race_id, citizenship_id)
HAVING count(*) > 0
