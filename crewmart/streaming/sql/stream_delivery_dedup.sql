SELECT DISTINCT record_id, snapshot_date, emp_id, salary, (received_at::DATE - snapshot_date)::INTEGER AS delay_days
FROM hr_snapshots
