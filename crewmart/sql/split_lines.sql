-- The lines other than headers, less a final carriage return, split at their tabs.
SELECT *, len(parts) = 18 AND list_max([length(part) FOR part IN parts]) <= 1000 AS well_formed
FROM (
    SELECT line_id, file_name, line_no,
           regexp_replace(line, '\r$', '') AS text,
           string_split(text, chr(9)) AS parts
    FROM hr_file_lines
    WHERE line_no <> 1
)
