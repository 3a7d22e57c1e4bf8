SELECT monthname(payment_stamp) AS month, count(*) AS receipt_rows FROM receipts GROUP BY ALL
