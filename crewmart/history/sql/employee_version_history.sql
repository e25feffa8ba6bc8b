WITH islands AS (
    SELECT *, snapshot_no - row_number() OVER (
               PARTITION BY v_emp_id, f_position, f_department, v_salary, v_termination_date ORDER BY snapshot_no
           ) AS island
    FROM effective
),
runs AS (
    SELECT v_emp_id AS emp_id, f_position, f_department, v_salary, v_termination_date, island,
           min(snapshot_date) AS valid_from, max(snapshot_no) + 1 AS next_no
    FROM islands
    GROUP BY ALL
)
SELECT r.emp_id, row_number() OVER (PARTITION BY r.emp_id ORDER BY valid_from)::INTEGER AS version_no,
       r.f_position AS position_desc, r.f_department AS department_desc, r.v_salary AS salary,
       r.v_termination_date AS termination_date, valid_from, c.snapshot_date AS valid_to,
       CASE WHEN e.v_emp_id IS NOT NULL THEN 'change' WHEN c.snapshot_date IS NOT NULL THEN 'absence' END AS ended_by
FROM runs r
LEFT JOIN calendar c ON c.snapshot_no = next_no
LEFT JOIN effective e ON e.snapshot_no = next_no AND e.v_emp_id = r.emp_id
