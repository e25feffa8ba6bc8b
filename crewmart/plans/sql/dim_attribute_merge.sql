WITH listed AS (SELECT DISTINCT dimension, member FROM staged_mentions WHERE usable),
largest AS (SELECT dimension, max(member_id) AS largest_id FROM members GROUP BY ALL),
changes AS (
    SELECT m.dimension, m.member, m.member_id AS stored_id,
           CASE WHEN l.member IS NULL THEN 'DELETE' ELSE 'KEEP' END AS action, m.member_id
    FROM members m LEFT JOIN listed l ON l.dimension = m.dimension AND l.member = m.member
    UNION ALL
    SELECT dimension, member, NULL, 'INSERT',
           coalesce(largest_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY member)
    FROM listed ANTI JOIN members USING (dimension, member) LEFT JOIN largest USING (dimension)
)
SELECT * FROM changes WHERE dimension IN ('marital_status', 'race', 'citizenship', 'contract_type')
