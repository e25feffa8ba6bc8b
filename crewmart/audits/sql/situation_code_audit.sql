SELECT v_situation_id AS situation_id, f_situation AS situation_desc, n AS row_count,
       m.member_desc AS stored_desc, l.lookup_id,
       CASE WHEN v_situation_id IS NULL THEN 'no_code'
            WHEN m.member_id IS NULL THEN 'unknown_code'
            WHEN m.member = f_situation THEN 'agrees'
            WHEN l.lookup_id IS NOT NULL THEN 'other_member'
            ELSE 'unknown_description'
       END AS verdict
FROM (SELECT v_situation_id, f_situation, count(*) AS n FROM staged GROUP BY ALL)
LEFT JOIN members m ON m.dimension = 'situation' AND m.member_id = v_situation_id
LEFT JOIN lookup_ids l ON l.dimension = 'situation' AND l.member = f_situation
