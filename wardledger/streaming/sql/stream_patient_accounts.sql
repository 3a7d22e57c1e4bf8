SELECT patient_id, count(*) AS order_lines,
       sum(coalesce(full_price, 0)) - sum(coalesce(amount_paid, 0)) AS balance,
       max(order_date) AS last_order_date,
       ['neither', 'paying', 'non_paying', 'both'][
           1 + max(if(full_price >= 1000, 1, 0)) + max(if(full_price = 0, 2, 0))] AS segment
FROM order_entries
WHERE voided = 0 AND patient_id IS NOT NULL
GROUP BY patient_id
