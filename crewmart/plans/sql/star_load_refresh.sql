SELECT emp_id, if(emp_id IN (SELECT emp_id FROM fact_employee), 'UPDATE', 'INSERT') AS action, * EXCLUDE (emp_id)
FROM file_facts
WHERE situation_id IN (FROM file_situation_ids)
