SELECT *, sum(billed - paid) OVER (PARTITION BY patient_id ORDER BY order_date) AS balance
FROM (
    SELECT patient_id, order_date, count(*) AS order_lines,
           sum(coalesce(full_price, 0)) AS billed, sum(coalesce(amount_paid, 0)) AS paid
    FROM order_entries WHERE voided = 0 AND patient_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
