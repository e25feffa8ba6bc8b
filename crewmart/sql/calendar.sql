-- The extracts that have an effective row.
SELECT DISTINCT snapshot_no, snapshot_date FROM effective
