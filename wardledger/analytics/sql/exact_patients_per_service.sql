-- The exact figures that the patient sketches estimate.
SELECT service_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_lines,
       count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (amount_paid < full_price) AS debtors
FROM order_entries
WHERE voided = 0 AND service_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY CUBE (service_id, month_start)
HAVING count(*) > 0
