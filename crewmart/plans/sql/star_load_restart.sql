WITH used AS (
    SELECT dimension, member, count(*) AS n
    FROM (SELECT unnest(named, recursive := true) FROM reloaded_rows)
    GROUP BY ALL
)
SELECT dimension, member, stored_id, member_id,
       if(member_id = min(member_id) OVER (PARTITION BY dimension, member), coalesce(n, 0), 0) AS fact_rows
FROM reloaded_members LEFT JOIN used USING (dimension, member)
WHERE member_id IS NOT NULL AND dimension <> 'situation'
