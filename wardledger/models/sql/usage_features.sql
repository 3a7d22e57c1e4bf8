-- The three features by which patients are clustered.
SELECT patient_id, ln(1 + count(DISTINCT order_date::DATE)) AS log_visits,
       ln(1 + sum(greatest(full_price, 0)) / 1000) AS log_billed,
       ln(1 + sum(greatest(full_price::DECIMAL(38, 2) - amount_paid, 0)) / 1000) AS log_owed
FROM order_entries
WHERE voided = 0 AND patient_id IS NOT NULL
GROUP BY ALL
