SELECT created_at::DATE AS transaction_date, cashier, count(*) FILTER (voided = 0) AS live_lines,
       count(DISTINCT patient_id) FILTER (voided = 0) AS patients,
       coalesce(sum(full_price) FILTER (voided = 0), 0) AS billed,
       coalesce(sum(amount_paid) FILTER (voided = 0), 0) AS paid,
       count(*) - live_lines AS voided_lines, coalesce(sum(full_price), 0) - billed AS voided_billed
FROM order_entries
WHERE created_at IS NOT NULL
GROUP BY transaction_date, cashier
