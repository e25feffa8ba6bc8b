WITH unknown AS (FROM staged_mentions ANTI JOIN members USING (dimension, member) WHERE usable),
counted AS (
    SELECT dimension,
           (SELECT count(*) FROM members m WHERE m.dimension = d.dimension) AS members,
           (SELECT coalesce(max(member_id), 0) FROM members m WHERE m.dimension = d.dimension) AS largest_id,
           (SELECT count(DISTINCT member) FROM unknown u WHERE u.dimension = d.dimension) AS new_members
    FROM dimensions d
)
SELECT *, largest_id + new_members AS largest_after, 32767 - largest_after AS ids_left, ids_left < 0 AS overflows,
       CASE WHEN overflows THEN 0 WHEN new_members > 0 THEN ids_left // new_members END AS loads_left
FROM counted
