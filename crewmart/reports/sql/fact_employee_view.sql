SELECT emp_id, birth_date, termination_date, situation_id, retention_days,
       age, age_group, retention_days_group, bad_hiring
FROM computed_fact
