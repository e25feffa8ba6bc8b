WITH times (member, starts, ends) AS (
    VALUES ('first shift', '07:00:00', '15:00:00'),
           ('second shift', '15:00:00', '23:00:00'),
           ('third shift', '23:00:00', '07:00:00')
),
listed AS (
    SELECT DISTINCT member, starts, ends
    FROM staged_mentions LEFT JOIN times USING (member)
    WHERE dimension = 'shift' AND usable
),
stored AS (SELECT *, lower(rtrim(shift_desc, ' ')) AS member FROM dim_shift)
SELECT s.member, s.shift_id AS stored_id,
       CASE WHEN l.member IS NULL THEN 'DELETE'
            WHEN s.shift_start_time <> starts OR s.shift_end_time <> ends THEN 'UPDATE'
            ELSE 'KEEP'
       END AS action,
       if(action = 'UPDATE', starts, s.shift_start_time) AS shift_start_time,
       if(action = 'UPDATE', ends, s.shift_end_time) AS shift_end_time,
       s.shift_id
FROM stored s LEFT JOIN listed l ON l.member = s.member
UNION ALL
SELECT member, NULL, 'INSERT', starts, ends,
       (SELECT coalesce(max(shift_id), 0) FROM stored) + row_number() OVER (ORDER BY member)
FROM listed ANTI JOIN stored USING (member)
