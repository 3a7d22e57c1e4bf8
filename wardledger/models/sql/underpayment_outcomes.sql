-- The visits whose risk is predicted, and whether they left a balance.
SELECT patient_id, order_date::DATE AS visit_date, sum(full_price) AS billed,
       bool_or((amount_paid < full_price) IS TRUE) AS underpaid
FROM order_entries
WHERE voided = 0 AND full_price > 0 AND patient_id IS NOT NULL
  AND visit_date BETWEEN '2024-01-15' AND '2024-02-14'
GROUP BY ALL
