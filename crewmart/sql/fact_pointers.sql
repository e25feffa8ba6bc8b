-- One row per fact row and dimension.
UNPIVOT (
    SELECT emp_id, department_id AS department, position_id AS "position", marital_status_id AS marital_status,
           shift_id AS shift, race_id AS race, situation_id AS situation, citizenship_id AS citizenship,
           contract_type_id AS contract_type
    FROM fact_employee
) ON COLUMNS(* EXCLUDE (emp_id)) INTO NAME dimension VALUE member_id
