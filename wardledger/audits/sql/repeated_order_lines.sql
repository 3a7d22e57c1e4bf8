SELECT patient_id, service_id, order_date, quantity, full_price, count(*) AS copies,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       sum(full_price) - full_price AS excess_billed
FROM order_entries
WHERE voided = 0 AND patient_id IS NOT NULL AND service_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY patient_id, service_id, order_date, quantity, full_price
HAVING copies > 1
