-- The department merge, less the spelling, which for a new member may be that of any row.
WITH listed AS (SELECT DISTINCT member FROM staged_mentions WHERE dimension = 'department' AND usable),
stored AS (SELECT * FROM members WHERE dimension = 'department')
SELECT member, member_id AS stored_id,
       CASE WHEN member IN (FROM listed) THEN 'KEEP' ELSE 'DELETE' END AS action, member_id AS department_id
FROM stored
UNION ALL
SELECT member, NULL, 'INSERT', (SELECT coalesce(max(member_id), 0) FROM stored) + row_number() OVER (ORDER BY member)
FROM listed ANTI JOIN stored USING (member)
