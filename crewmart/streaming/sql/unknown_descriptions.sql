-- The new members of the stream, less their keys, which depend on the order of the batches.
SELECT dimension, member, count(DISTINCT record_id) AS records,
       first(record_id ORDER BY received_at, record_id) AS first_record_id,
       first(snapshot_date ORDER BY received_at, record_id) AS first_snapshot
FROM (SELECT record_id, snapshot_date, received_at, unnest(named, recursive := true) FROM delivered)
ANTI JOIN members USING (dimension, member)
WHERE usable
GROUP BY dimension, member
