-- The smallest stored id of each folded description.
SELECT dimension, member, min(member_id) AS lookup_id FROM members WHERE member IS NOT NULL GROUP BY ALL
