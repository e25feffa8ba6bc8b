WITH listed AS (
    SELECT v_emp_id, snapshot_no, min(snapshot_no) OVER (PARTITION BY v_emp_id) AS first_no,
           (f_position, f_department, v_salary, v_termination_date, v_situation_id) AS tracked
    FROM effective
),
paired AS (
    SELECT coalesce(new.snapshot_no, old.snapshot_no + 1) AS snapshot_no,
           new.first_no < new.snapshot_no AS seen_before,
           CASE WHEN old.v_emp_id IS NULL THEN 'inserted'
                WHEN new.v_emp_id IS NULL THEN 'deleted'
                WHEN old.tracked IS DISTINCT FROM new.tracked THEN 'changed'
                ELSE 'unchanged'
           END AS outcome
    FROM listed new FULL JOIN listed old ON old.v_emp_id = new.v_emp_id AND old.snapshot_no + 1 = new.snapshot_no
)
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'inserted' AND seen_before) AS returned,
       count(*) FILTER (outcome = 'deleted') AS deleted,
       count(*) FILTER (outcome = 'changed') AS changed,
       count(*) FILTER (outcome = 'unchanged') AS unchanged
FROM paired JOIN calendar USING (snapshot_no)
GROUP BY snapshot_date
