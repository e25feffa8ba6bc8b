WITH final AS (
    SELECT v_emp_id, v_hire_date, v_termination_date, employed
    FROM effective
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY v_emp_id)
),
as_reported AS (
    SELECT snapshot_date, v_emp_id, true AS in_reported
    FROM effective
    WHERE v_hire_date <= snapshot_date AND (employed OR v_termination_date > snapshot_date)
),
as_restated AS (
    SELECT snapshot_date, v_emp_id, true AS in_restated
    FROM final JOIN calendar ON v_hire_date <= snapshot_date AND (employed OR v_termination_date > snapshot_date)
)
SELECT snapshot_date, count(in_reported) AS reported, count(in_restated) AS restated,
       count(in_restated) FILTER (in_reported IS NULL) AS added,
       count(in_reported) FILTER (in_restated IS NULL) AS removed
FROM calendar LEFT JOIN (FROM as_reported FULL JOIN as_restated USING (snapshot_date, v_emp_id)) USING (snapshot_date)
GROUP BY snapshot_date
