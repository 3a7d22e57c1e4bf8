-- The live lines on which an identified patient owes something.
SELECT *, full_price::DECIMAL(38, 2) - amount_paid AS owed, DATE '2024-02-14' - order_date::DATE AS days
FROM order_entries
WHERE voided = 0 AND patient_id IS NOT NULL AND amount_paid < full_price
