WITH member_checks AS (
    SELECT dimension, member_id,
           count(*) OVER (PARTITION BY dimension, member_id) > 1 AS shares_id,
           count(member) OVER (PARTITION BY dimension, member) > 1 AS shares_text,
           length(rtrim(member_desc, ' ')) AS text_length
    FROM members
),
by_dimension AS (
    SELECT dimension, count(*) FILTER (shares_id) AS ids, count(*) FILTER (shares_text) AS texts,
           count(*) FILTER (text_length > width) AS wide, count(member_id) AS n
    FROM dimensions LEFT JOIN member_checks USING (dimension)
    GROUP BY dimension
),
of_fact (column_name, rule, violations) AS (
    SELECT dimension || '_id', 'foreign_key', count(member_id)
    FROM dimensions LEFT JOIN (FROM fact_pointers ANTI JOIN members USING (dimension, member_id)) USING (dimension)
    GROUP BY dimension
    UNION ALL
    SELECT 'emp_id', 'unique', count(*) FROM (FROM fact_employee QUALIFY count(emp_id) OVER (PARTITION BY emp_id) > 1)
    UNION ALL SELECT 'employee_name', 'width', count(*) FROM fact_employee WHERE length(rtrim(employee_name, ' ')) > 50
    UNION ALL SELECT 'sex', 'width', count(*) FROM fact_employee WHERE length(rtrim(sex, ' ')) > 1
    UNION ALL
    SELECT 'termination_reason', 'width', count(*)
    FROM fact_employee
    WHERE length(rtrim(termination_reason, ' ')) > 1000
)
SELECT 'fact_employee' AS table_name, *, (SELECT count(*) FROM fact_employee) AS checked_rows FROM of_fact
UNION ALL SELECT 'dim_' || dimension, dimension || '_id', 'primary_key', ids, n FROM by_dimension
UNION ALL SELECT 'dim_' || dimension, dimension || '_desc', 'unique', texts, n FROM by_dimension
UNION ALL SELECT 'dim_' || dimension, dimension || '_desc', 'width', wide, n FROM by_dimension
UNION ALL
SELECT 'dim_position', 'department_id', 'foreign_key', count(*) - count(d.department_id), count(*)
FROM dim_position p LEFT JOIN dim_department d ON d.department_id = p.department_id
