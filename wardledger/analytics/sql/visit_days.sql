-- The dates on which each identified patient paid.
SELECT patient_id, payment_stamp::DATE AS day, count(*) AS receipts, count(receipt_number) AS numbered
FROM receipts
WHERE patient_id IS NOT NULL AND payment_stamp IS NOT NULL
GROUP BY ALL
