-- The last row received per extract and employee number, with the extract's place in the sequence.
SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS snapshot_no
FROM delivered
WHERE v_emp_id > 0
QUALIFY row_number() OVER (PARTITION BY snapshot_date, v_emp_id ORDER BY received_at DESC, record_id DESC) = 1
