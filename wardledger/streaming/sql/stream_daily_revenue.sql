SELECT created_at::DATE AS transaction_date, count(*) AS order_lines, sum(full_price) AS total_collected
FROM order_entries
WHERE created_at IS NOT NULL AND cashier IN ('1', '8', '9')
GROUP BY ALL
