-- All visit costs of each month in ascending order, in which an estimated quantile can be located.
WITH visits AS (
    SELECT order_date::DATE AS day, sum(full_price) AS cost
    FROM order_entries WHERE voided = 0 AND patient_id IS NOT NULL GROUP BY patient_id, day
)
SELECT date_trunc('month', day)::DATE AS month_start, list(cost ORDER BY cost) AS costs
FROM visits
WHERE day IS NOT NULL AND cost IS NOT NULL
GROUP BY ALL
