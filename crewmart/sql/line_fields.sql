-- The well-formed lines as 18 text fields.
SELECT line_id, file_name, line_no,
       f[1] AS emp_id, f[2] AS employee_name, f[3] AS sex, f[4] AS hire_date, f[5] AS position_id,
       f[6] AS position_desc, f[7] AS department_desc, f[8] AS shift_desc, f[9] AS contract_type_desc,
       f[10] AS marital_status_desc, f[11] AS birth_date, f[12] AS citizenship_desc, f[13] AS race_desc,
       f[14] AS salary, f[15] AS termination_date, f[16] AS situation_id, f[17] AS situation_desc,
       f[18] AS termination_reason
FROM (SELECT *, [nullif(part, '') FOR part IN parts] AS f FROM split_lines WHERE well_formed)
