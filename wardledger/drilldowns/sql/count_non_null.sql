SELECT patient_id, count(*) AS receipt_rows, count(receipt_number) AS numbered FROM receipts GROUP BY ALL
