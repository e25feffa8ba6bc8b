SELECT l.file_name, count(r.line_id) AS staged, count(*) - count(r.line_id) AS malformed,
       count(*) FILTER (r.sound) AS sound
FROM split_lines l LEFT JOIN file_records r ON r.line_id = l.line_id
GROUP BY l.file_name
