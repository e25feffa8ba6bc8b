SELECT line_id, file_name, line_no, len(parts)::INTEGER AS field_count,
       CASE WHEN len(parts) < 18 THEN 'too_few_fields'
            WHEN len(parts) > 18 THEN 'too_many_fields'
            ELSE 'field_too_long'
       END AS reason,
       text AS line, count(*) OVER () > 10 AS over_limit
FROM split_lines
WHERE NOT well_formed
