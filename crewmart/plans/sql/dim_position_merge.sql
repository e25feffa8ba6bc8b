WITH home AS (SELECT max(member) FROM members WHERE dimension = 'department' AND member_id = 1),
pairs AS (
    SELECT f_position AS member,
           coalesce(CASE WHEN f_position = 'accountant i' THEN (FROM home) END, f_department) AS department,
           count(*) AS n
    FROM staged
    WHERE has_department AND length(rtrim(position_desc, ' ')) <= 50
    GROUP BY 1, 2
),
listed AS (
    SELECT member, first(department ORDER BY n DESC, department) AS department, count(*) > 1 AS conflict
    FROM pairs
    GROUP BY member
),
stored AS (SELECT *, lower(rtrim(position_desc, ' ')) AS member FROM dim_position)
SELECT s.member, s.position_id AS stored_id,
       CASE WHEN l.member IS NULL THEN 'DELETE'
            WHEN s.department_id = d.lookup_id THEN 'KEEP'
            ELSE 'UPDATE'
       END AS action,
       l.department, l.conflict, s.position_id
FROM stored s
LEFT JOIN listed l ON l.member = s.member
LEFT JOIN lookup_ids d ON d.dimension = 'department' AND d.member = l.department
UNION ALL
SELECT member, NULL, 'INSERT', department, conflict,
       (SELECT coalesce(max(position_id), 0) FROM stored) + row_number() OVER (ORDER BY member)
FROM listed ANTI JOIN stored USING (member)
