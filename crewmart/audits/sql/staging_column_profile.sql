WITH counted AS (
    SELECT field_name, text, count(*) AS n
    FROM hr_staging UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (row_id))))
    GROUP BY ALL
),
fields AS (SELECT column_name AS field_name FROM (DESCRIBE hr_staging) WHERE column_name <> 'row_id')
SELECT field_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0)::BIGINT AS blank_count,
       count(text) AS distinct_count,
       count(DISTINCT lower(rtrim(text, ' '))) AS folded_count,
       max(length(rtrim(text, ' ')))::INTEGER AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM fields LEFT JOIN counted USING (field_name)
GROUP BY field_name
