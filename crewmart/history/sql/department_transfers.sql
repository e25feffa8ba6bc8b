SELECT new.snapshot_date, old.f_department AS from_department, new.f_department AS to_department,
       count(*) AS employees, count(*) FILTER (old.f_position = new.f_position) AS same_position,
       count(*) / sum(count(*)) OVER (PARTITION BY new.snapshot_date, old.f_department) AS outflow_share
FROM effective old JOIN effective new ON new.v_emp_id = old.v_emp_id AND new.snapshot_no = old.snapshot_no + 1
WHERE old.employed AND new.employed AND old.f_department <> new.f_department
GROUP BY new.snapshot_date, old.f_department, new.f_department
