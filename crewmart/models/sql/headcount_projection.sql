WITH RECURSIVE placed AS (
    SELECT v_emp_id, snapshot_no, lookup_id AS department_id,
           snapshot_no = (SELECT max(snapshot_no) FROM calendar) AS is_last
    FROM effective JOIN lookup_ids ON dimension = 'department' AND member = f_department
    WHERE employed
),
observed AS (
    SELECT a.department_id AS origin, b.department_id AS destination,
           count(*) / sum(count(*)) OVER (PARTITION BY a.department_id) AS rate
    FROM placed a LEFT JOIN placed b ON b.v_emp_id = a.v_emp_id AND b.snapshot_no = a.snapshot_no + 1
    WHERE NOT a.is_last
    GROUP BY a.department_id, b.department_id
),
rates AS (
    SELECT * FROM observed WHERE destination IS NOT NULL
    UNION ALL
    SELECT department_id, department_id, if(bool_and(is_last), 1, 0) FROM placed GROUP BY department_id
),
projected (step, department_id, expected_headcount) AS (
    SELECT 0, department_id, (count(*) FILTER (is_last))::DOUBLE FROM placed GROUP BY department_id
    UNION ALL
    SELECT step + 1, destination, sum(expected_headcount * rate)
    FROM projected JOIN rates ON origin = department_id
    WHERE step < 12
    GROUP BY step, destination
)
SELECT * FROM projected
