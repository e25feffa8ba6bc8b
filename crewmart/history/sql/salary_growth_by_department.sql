SELECT new.snapshot_date, new.f_department AS department_desc, count(*) AS employees,
       count(*) FILTER (new.v_salary > old.v_salary) AS raised,
       count(*) FILTER (new.v_salary < old.v_salary) AS cut,
       sum(new.v_salary) / sum(old.v_salary) AS payroll_ratio,
       median(new.v_salary / old.v_salary) FILTER (new.v_salary > old.v_salary) AS median_raise_ratio
FROM effective old JOIN effective new ON new.v_emp_id = old.v_emp_id AND new.snapshot_no = old.snapshot_no + 1
WHERE old.employed AND new.employed AND old.v_salary > 0 AND new.v_salary > 0
GROUP BY new.snapshot_date, new.f_department
