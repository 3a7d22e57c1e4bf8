SELECT DISTINCT patient_id, receipt_number, payment_stamp, payment_stamp::DATE AS payment_date
FROM receipts
WHERE payment_stamp IS NOT NULL
