SELECT patient_id, service_id, abs(full_price) AS amount, count(*) FILTER (full_price < 0) AS reversals,
       max(created_at) FILTER (full_price < 0) AS last_reversed_at,
       count(*) FILTER (full_price > 0) AS charges,
       -sum(full_price) AS excess_reversed
FROM order_entries
WHERE voided = 0 AND patient_id IS NOT NULL AND service_id IS NOT NULL
GROUP BY patient_id, service_id, amount
HAVING excess_reversed > 0
