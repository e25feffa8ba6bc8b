-- Text records with their values (v_), their folded descriptions (f_) and their first faults.
WITH converted AS (
    SELECT *,
           [CASE WHEN trim(t, ' ') = '' THEN 0
                 WHEN regexp_full_match(trim(t, ' '), '[+-]?[0-9]+') THEN try_cast(trim(t, ' ') AS BIGINT)
            END FOR t IN [emp_id, situation_id]] AS integers,
           [CASE WHEN trim(t, ' ') = '' THEN DATE '1900-01-01'
                 WHEN regexp_full_match(trim(t, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND t NOT LIKE '%/0000%'
                 THEN try_strptime(trim(t, ' '), '%d/%m/%Y')::DATE
            END FOR t IN [hire_date, birth_date, termination_date]] AS dates,
           replace(replace(salary, ' ', ''), ',', '.') AS amount
    FROM text_records
)
SELECT * EXCLUDE (integers, dates, amount),
       try_cast(integers[1] AS INTEGER)::BIGINT AS v_emp_id,
       try_cast(integers[2] AS SMALLINT)::BIGINT AS v_situation_id,
       dates[1] AS v_hire_date,
       dates[2] AS v_birth_date,
       dates[3] AS v_termination_date,
       (dates[3] - dates[1])::INTEGER AS v_retention_days,
       dates[3] = DATE '1900-01-01' AS employed,
       CASE WHEN amount = '' THEN 0
            WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE)
       END AS v_salary,
       CASE WHEN length(rtrim(employee_name, ' ')) <= 50 THEN employee_name[:50] END AS v_employee_name,
       CASE WHEN length(rtrim(sex, ' ')) <= 1 THEN sex[:1] END AS v_sex,
       CASE WHEN length(rtrim(termination_reason, ' ')) <= 1000 THEN termination_reason[:1000]
       END AS v_termination_reason,
       lower(rtrim(position_desc, ' ')) AS f_position,
       lower(rtrim(department_desc, ' ')) AS f_department,
       lower(rtrim(shift_desc, ' ')) AS f_shift,
       lower(rtrim(contract_type_desc, ' ')) AS f_contract_type,
       lower(rtrim(marital_status_desc, ' ')) AS f_marital_status,
       lower(rtrim(citizenship_desc, ' ')) AS f_citizenship,
       lower(rtrim(race_desc, ' ')) AS f_race,
       lower(rtrim(situation_desc, ' ')) AS f_situation,
       [{dimension: d[1], text: d[2], member: lower(rtrim(d[2], ' ')),
         usable: coalesce(length(rtrim(d[2], ' ')) <= d[3], false)}
        FOR d IN [('department', department_desc, 50), ('position', position_desc, 50),
                  ('marital_status', marital_status_desc, 15), ('shift', shift_desc, 15),
                  ('race', race_desc, 50), ('situation', situation_desc, 50),
                  ('citizenship', citizenship_desc, 50), ('contract_type', contract_type_desc, 50)]] AS named,
       named[1].usable AS has_department,
       CASE WHEN emp_id IS NULL THEN 'emp_id'
            WHEN position_desc IS NULL THEN 'position_desc'
            WHEN department_desc IS NULL THEN 'department_desc'
            WHEN shift_desc IS NULL THEN 'shift_desc'
            WHEN contract_type_desc IS NULL THEN 'contract_type_desc'
            WHEN marital_status_desc IS NULL THEN 'marital_status_desc'
            WHEN citizenship_desc IS NULL THEN 'citizenship_desc'
            WHEN race_desc IS NULL THEN 'race_desc'
            WHEN situation_id IS NULL THEN 'situation_id'
       END AS first_missing,
       [w[1] FOR w IN [('employee_name', employee_name, 50), ('sex', sex, 1), ('position_id', position_id, 1000),
                       ('position_desc', position_desc, 50), ('department_desc', department_desc, 50),
                       ('shift_desc', shift_desc, 15), ('contract_type_desc', contract_type_desc, 50),
                       ('marital_status_desc', marital_status_desc, 15), ('citizenship_desc', citizenship_desc, 50),
                       ('race_desc', race_desc, 50), ('situation_desc', situation_desc, 50),
                       ('termination_reason', termination_reason, 1000)]
        IF length(rtrim(w[2], ' ')) > w[3]] AS too_wide,
       CASE WHEN emp_id IS NOT NULL AND v_emp_id IS NULL THEN 'emp_id'
            WHEN hire_date IS NOT NULL AND v_hire_date IS NULL THEN 'hire_date'
            WHEN birth_date IS NOT NULL AND v_birth_date IS NULL THEN 'birth_date'
            WHEN salary IS NOT NULL AND v_salary IS NULL THEN 'salary'
            WHEN termination_date IS NOT NULL AND v_termination_date IS NULL THEN 'termination_date'
            WHEN situation_id IS NOT NULL AND v_situation_id IS NULL THEN 'situation_id'
       END AS first_unreadable,
       coalesce(first_missing, too_wide[1], first_unreadable) IS NULL AS sound
FROM converted
