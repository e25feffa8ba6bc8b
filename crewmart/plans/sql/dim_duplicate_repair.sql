WITH used AS (
    SELECT dimension, member, member_id, lookup_id,
           (SELECT count(*) FROM fact_pointers f WHERE f.dimension = m.dimension AND f.member_id = m.member_id) AS n
    FROM members m JOIN lookup_ids USING (dimension, member)
)
SELECT dimension, member_id AS dropped_id, lookup_id AS kept_id, member, n AS fact_rows_moved,
       sum(n) OVER (PARTITION BY dimension, member)::BIGINT AS fact_rows_after
FROM used
QUALIFY member_id <> lookup_id
