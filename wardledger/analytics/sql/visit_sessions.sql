WITH events AS (
    SELECT patient_id, order_date AS moment, true AS is_line, full_price, amount_paid
    FROM order_entries WHERE voided = 0
    UNION ALL
    SELECT patient_id, payment_stamp, false, NULL, NULL FROM receipts
), marked AS (
    SELECT *, (moment <= lag(moment) OVER (PARTITION BY patient_id ORDER BY moment) + INTERVAL 6 HOUR)
           IS NOT TRUE AS opens
    FROM events WHERE patient_id IS NOT NULL AND moment IS NOT NULL
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY moment))::INT AS visit_no FROM marked
)
SELECT patient_id, visit_no, min(moment) AS started_at, max(moment) AS ended_at,
       count(*) FILTER (is_line) AS order_lines, count(*) FILTER (NOT is_line) AS receipt_rows,
       coalesce(sum(full_price), 0) AS billed, coalesce(sum(amount_paid), 0) AS paid
FROM numbered
GROUP BY ALL
