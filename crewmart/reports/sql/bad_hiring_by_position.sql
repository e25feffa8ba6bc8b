SELECT *, rank() OVER (ORDER BY bad_hiring_rate DESC)::INTEGER AS rate_rank
FROM (
    SELECT position_id, position_desc, count(*) AS hires, count(*) FILTER (bad_hiring = 1) AS flagged,
           count(*) FILTER (bad_hiring = 1 AND termination_date > DATE '1900-01-01' AND retention_days >= 0)
               AS confirmed,
           confirmed / hires AS bad_hiring_rate
    FROM computed_fact LEFT JOIN dim_position USING (position_id)
    GROUP BY position_id, position_desc
)
