WITH accepted AS (
    SELECT * EXCLUDE (row_id, sound, loadable)
    FROM (SELECT * FROM conformed WHERE sound QUALIFY count(*) OVER (PARTITION BY emp_id) = 1)
    WHERE loadable AND situation_id IN (SELECT situation_id FROM dim_situation)
),
stored AS (SELECT emp_id, count(*) AS copies FROM fact_employee GROUP BY ALL)
SELECT coalesce(a.emp_id, s.emp_id) AS emp_id,
       CASE WHEN s.emp_id IS NULL THEN 'INSERT'
            WHEN a.emp_id IS NOT NULL THEN 'UPDATE'
            WHEN s.emp_id IN (SELECT emp_id FROM conformed) THEN 'HOLD'
            ELSE 'DELETE'
       END AS action,
       CASE WHEN s.emp_id IS NULL THEN 1 WHEN s.emp_id IN (SELECT emp_id FROM conformed) THEN copies ELSE 0
       END AS rows_after,
       a.* EXCLUDE (emp_id)
FROM stored s FULL JOIN accepted a ON a.emp_id = s.emp_id
