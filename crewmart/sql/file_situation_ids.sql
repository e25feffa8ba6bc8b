-- The ids of the situation dimension after a load of the archived files over the stored star.
WITH listed AS (SELECT DISTINCT f_situation AS member FROM file_records WHERE length(rtrim(situation_desc, ' ')) <= 50),
stored AS (SELECT * FROM members WHERE dimension = 'situation')
SELECT member_id FROM stored SEMI JOIN listed USING (member)
UNION ALL
SELECT (SELECT coalesce(max(member_id), 0) FROM stored) + row_number() OVER ()
FROM listed ANTI JOIN stored USING (member)
