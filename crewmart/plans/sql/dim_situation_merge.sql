WITH listed AS (
    SELECT DISTINCT member FROM staged_mentions WHERE dimension = 'situation' AND (usable OR text IS NULL)
),
stored AS (SELECT * FROM members WHERE dimension = 'situation')
SELECT member, member_id AS stored_id,
       CASE WHEN member IN (FROM listed) THEN 'KEEP' ELSE 'DELETE' END AS action, member_id AS situation_id
FROM stored
UNION ALL
SELECT member, NULL, 'INSERT',
       (SELECT coalesce(max(member_id), 0) FROM stored) + row_number() OVER (ORDER BY member NULLS FIRST)
FROM listed ANTI JOIN stored USING (member)
