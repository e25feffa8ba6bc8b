SELECT member, first_snapshot, row_number() OVER (ORDER BY first_snapshot, member) AS member_id
FROM (
    SELECT lower(rtrim(employee_name, ' ')) AS member, min(snapshot_date) AS first_snapshot
    FROM hr_snapshots
    GROUP BY 1
)
WHERE member <> ''
