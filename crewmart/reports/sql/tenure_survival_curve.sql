WITH durations AS (
    SELECT contract_type_id, has_left,
           (if(has_left, termination_date, DATE '2025-06-30') - hire_date)::INTEGER AS tenure_days
    FROM employments
),
steps AS (
    SELECT contract_type_id, tenure_days, at_risk, count(*) AS leavers
    FROM (SELECT *, count(*) OVER (PARTITION BY contract_type_id ORDER BY tenure_days DESC) AS at_risk FROM durations)
    WHERE has_left
    GROUP BY ALL
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY contract_type_id ORDER BY tenure_days) AS survival
FROM steps
