SELECT line.patient_id, order_date::DATE AS visit_date, count(*) AS order_lines,
       sum(full_price) AS billed, coalesce(sum(amount_paid), 0) AS paid
FROM order_entries line
ANTI JOIN receipts ON receipts.patient_id = line.patient_id AND payment_stamp::DATE = order_date::DATE
WHERE voided = 0 AND full_price > 0 AND line.patient_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
