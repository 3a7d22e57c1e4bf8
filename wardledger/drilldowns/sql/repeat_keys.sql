SELECT payment_stamp::DATE AS day, patient_id, count(*) AS visits
FROM receipts GROUP BY ALL HAVING visits >= 2
