SELECT department_id,
       row_number() OVER (PARTITION BY department_id ORDER BY count(*) DESC, reason)::INTEGER AS reason_rank,
       reason, count(*) AS leavers, count(*) / sum(count(*)) OVER (PARTITION BY department_id) AS share,
       count(*) FILTER (situation_id = 4) AS fired
FROM (SELECT *, lower(rtrim(split_part(termination_reason, ';', 1), ' ')) AS reason FROM fact_employee)
WHERE termination_date > DATE '1900-01-01' AND reason <> ''
GROUP BY department_id, reason
QUALIFY reason_rank <= 5
