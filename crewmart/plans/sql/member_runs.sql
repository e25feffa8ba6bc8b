-- The result of a backfill, less the keys, whose order within one load is free.
WITH held AS (
    SELECT DISTINCT dimension, member, snapshot_date, snapshot_no
    FROM (SELECT snapshot_date, snapshot_no, has_department, unnest(named, recursive := true) FROM effective)
    WHERE usable AND (dimension <> 'position' OR has_department)
)
SELECT dimension, member, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM calendar) AS is_current
FROM (SELECT *, snapshot_no - row_number() OVER (PARTITION BY dimension, member ORDER BY snapshot_no) AS run FROM held)
GROUP BY dimension, member, run
