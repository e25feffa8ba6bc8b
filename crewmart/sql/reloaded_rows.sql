-- The staged rows that such a load accepts.
SELECT *
FROM (SELECT * FROM staged WHERE sound QUALIFY count(*) OVER (PARTITION BY v_emp_id) = 1)
WHERE v_situation_id IN (SELECT member_id FROM reloaded_members WHERE dimension = 'situation')
