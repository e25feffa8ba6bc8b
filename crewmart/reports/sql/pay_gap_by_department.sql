WITH people AS (
    SELECT department_id, position_id, salary, upper(rtrim(sex, ' ')) = 'F' AS is_woman
    FROM on_payroll
    WHERE upper(rtrim(sex, ' ')) IN ('F', 'M')
),
compared AS (
    SELECT *, avg(salary) FILTER (is_woman) OVER job / avg(salary) FILTER (NOT is_woman) OVER job AS job_ratio
    FROM people
    WINDOW job AS (PARTITION BY department_id, position_id)
)
SELECT department_id, count(*) FILTER (is_woman) AS women, count(*) FILTER (NOT is_woman) AS men,
       avg(salary) FILTER (is_woman) AS women_mean, avg(salary) FILTER (NOT is_woman) AS men_mean,
       women_mean / men_mean AS raw_ratio, count(job_ratio) AS comparable_rows, avg(job_ratio) AS adjusted_ratio
FROM compared
GROUP BY department_id
