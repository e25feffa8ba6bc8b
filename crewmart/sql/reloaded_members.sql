-- Every stored and every new member after a load of the staged extract. Deleted ones have no member_id.
WITH listed AS (
    SELECT DISTINCT dimension, member FROM staged_mentions WHERE usable AND (dimension <> 'position' OR has_department)
),
largest AS (SELECT dimension, max(member_id) AS largest_id FROM members GROUP BY ALL)
SELECT m.dimension, m.member, m.member_id AS stored_id, if(l.member IS NULL, NULL, m.member_id) AS member_id
FROM members m LEFT JOIN listed l ON l.dimension = m.dimension AND l.member = m.member
UNION ALL
SELECT dimension, member, NULL, coalesce(largest_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY member)
FROM listed ANTI JOIN members USING (dimension, member) LEFT JOIN largest USING (dimension)
