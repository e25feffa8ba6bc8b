SELECT snapshot_date, lookup_id AS department_id, count(*) AS listed, count(*) FILTER (employed) AS headcount,
       coalesce(sum(v_salary) FILTER (employed AND v_salary > 0), 0) AS payroll
FROM effective LEFT JOIN lookup_ids ON dimension = 'department' AND member = f_department
GROUP BY snapshot_date, lookup_id
