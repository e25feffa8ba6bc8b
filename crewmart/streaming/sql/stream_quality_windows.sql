SELECT received_at::DATE AS window_date, (hour(received_at) // 6 * 6)::INTEGER AS start_hour,
       count(*) AS deliveries, count(*) FILTER (NOT sound) AS unsound, count(*) FILTER (v_emp_id = 0) AS unnumbered,
       count(*) FILTER (received_at::DATE - snapshot_date > 7) AS late,
       max(received_at::DATE - snapshot_date)::INTEGER AS max_delay_days
FROM delivered
GROUP BY 1, 2
