SELECT patient_id, voided, date_created AS happened_at, 'registration' AS event, NULL AS receipt_number
FROM patient
UNION ALL
SELECT patient_id, NULL, payment_stamp, 'payment', receipt_number FROM receipts
