SELECT *, fact_rows > 0 OR position_rows > 0 AS blocked
FROM (
    SELECT dimension, member_id, member_desc,
           (SELECT count(*) FROM fact_pointers f
            WHERE f.dimension = m.dimension AND f.member_id = m.member_id) AS fact_rows,
           (SELECT count(*) FROM dim_position p
            WHERE m.dimension = 'department' AND p.department_id = m.member_id) AS position_rows
    FROM members m ANTI JOIN (FROM staged_mentions WHERE usable) USING (dimension, member)
)
