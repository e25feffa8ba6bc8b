SELECT emp_id, dimension, member_id, count(*) AS row_count
FROM fact_pointers ANTI JOIN members USING (dimension, member_id)
GROUP BY ALL
