SELECT v_emp_id AS emp_id, snapshot_date, record_id, f_position AS position_desc, f_department AS department_desc,
       v_salary AS salary, v_termination_date AS termination_date,
       last_received > TIMESTAMP '2024-10-02 12:00:00' AS replaced_later
FROM (SELECT *, max(received_at) OVER (PARTITION BY v_emp_id, snapshot_date) AS last_received FROM delivered)
WHERE v_emp_id > 0 AND received_at <= TIMESTAMP '2024-10-02 12:00:00'
QUALIFY row_number() OVER (PARTITION BY v_emp_id ORDER BY snapshot_date DESC, received_at DESC, record_id DESC) = 1
