SELECT dayname(payment_stamp) AS weekday, count(*) AS receipt_rows FROM receipts GROUP BY ALL
