-- The fact with its four computed columns on 2025-06-30.
SELECT *,
       floor((DATE '2025-06-30' - birth_date) / 365.25)::INTEGER AS age,
       CASE WHEN age >= 80 THEN '>80'
            WHEN age >= 20 THEN format('{0}0-{0}9', age // 10)
            WHEN age >= 15 THEN '15-19'
            ELSE 'Not Informed'
       END AS age_group,
       CASE WHEN termination_date = DATE '1900-01-01' THEN 'Still Employeed'
            WHEN retention_days <= 59 THEN 'Less than 60 days'
            WHEN retention_days <= 365 THEN 'Between 60 and 365 days'
            WHEN retention_days IS NOT NULL THEN 'Greater than 365 days'
       END AS retention_days_group,
       coalesce(retention_days < 60 AND situation_id = 4, false)::INTEGER AS bad_hiring
FROM fact_employee
