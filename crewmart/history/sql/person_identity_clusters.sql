WITH RECURSIVE identities AS (
    SELECT DISTINCT v_emp_id AS emp_id, lower(rtrim(employee_name, ' ')) AS name, v_birth_date AS born
    FROM delivered
    WHERE v_emp_id > 0
),
links AS (
    SELECT DISTINCT a.emp_id, b.emp_id AS other_id
    FROM identities a JOIN identities b USING (name, born)
    WHERE name <> '' AND born > DATE '1900-01-01'
),
reached (emp_id, other_id) AS (
    SELECT emp_id, emp_id FROM identities
    UNION
    SELECT r.emp_id, l.other_id FROM reached r JOIN links l ON l.emp_id = r.other_id
)
SELECT emp_id, min(other_id) AS person_id, count(*) AS numbers_held FROM reached GROUP BY emp_id
