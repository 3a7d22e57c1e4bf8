WITH payments AS (
    SELECT DISTINCT ON (patient_id, payment_stamp) * FROM receipts ORDER BY receipt_number NULLS LAST
), matched AS (
    SELECT line.*, receipt_number, payment_stamp, epoch_us(payment_stamp) - epoch_us(order_date) AS wait,
           wait <= 86400 * 1e6 AS in_time
    FROM (SELECT * FROM order_entries WHERE voided = 0) line
    ASOF LEFT JOIN payments ON line.patient_id = payments.patient_id AND order_date <= payment_stamp
)
SELECT patient_id, service_id, order_date, full_price, if(in_time, receipt_number, NULL) AS receipt_number,
       if(in_time, payment_stamp, NULL) AS payment_stamp, if(in_time, wait // 1000000, NULL) AS wait_seconds
FROM matched
