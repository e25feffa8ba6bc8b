SELECT *
FROM file_facts
WHERE situation_id BETWEEN 1 AND (
    SELECT count(DISTINCT f_situation) FROM file_records WHERE length(rtrim(situation_desc, ' ')) <= 50
)
