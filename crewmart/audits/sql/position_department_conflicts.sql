SELECT f_position AS position_desc, f_department AS department_desc, count(*) AS row_count,
       count(*) / sum(count(*)) OVER title AS share,
       count(*) OVER title AS departments,
       row_number() OVER (title ORDER BY count(*) DESC, f_department) = 1 AS is_main
FROM staged
WHERE f_position <> 'accountant i' AND f_department IS NOT NULL
GROUP BY f_position, f_department
WINDOW title AS (PARTITION BY f_position)
QUALIFY departments > 1
