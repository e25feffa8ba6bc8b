WITH first_run AS (
    SELECT 'dim_' || dimension AS table_name,
           count(member_id) FILTER (stored_id IS NULL) AS inserted,
           count(member_id) FILTER (stored_id IS NOT NULL) AS matched,
           count(stored_id) FILTER (member_id IS NULL) AS deleted
    FROM dimensions LEFT JOIN reloaded_members USING (dimension)
    GROUP BY dimension
    UNION ALL
    SELECT 'fact_employee', count(*) FILTER (f.emp_id IS NULL), count(*) FILTER (f.emp_id = v_emp_id),
           count(*) FILTER (v_emp_id IS NULL)
    FROM reloaded_rows FULL JOIN (SELECT DISTINCT emp_id FROM fact_employee) f ON f.emp_id = v_emp_id
)
SELECT 1 AS run, *, inserted + matched AS rows_after FROM first_run
UNION ALL
SELECT 2, table_name, 0, inserted + matched, 0, inserted + matched FROM first_run
