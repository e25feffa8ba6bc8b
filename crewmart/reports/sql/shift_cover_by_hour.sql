WITH shifts AS (
    SELECT shift_id, try_cast(shift_start_time AS TIME) AS starts, try_cast(shift_end_time AS TIME) AS ends
    FROM dim_shift
    WHERE regexp_full_match(shift_start_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
      AND regexp_full_match(shift_end_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
      AND shift_start_time <> shift_end_time
),
hours AS (
    SELECT department_id, epoch(starts) AS starts, epoch(ends) AS ends, unnest(range(24))::INTEGER AS hour_of_day
    FROM fact_employee LEFT JOIN shifts USING (shift_id)
    WHERE termination_date = DATE '1900-01-01'
)
SELECT department_id, hour_of_day,
       count(*) FILTER ((hour_of_day * 3600 - starts + 86400) % 86400 < (ends - starts + 86400) % 86400) AS on_shift,
       count(*) FILTER (starts IS NULL) AS unscheduled
FROM hours
GROUP BY ALL
