SELECT order_date::DATE AS order_day, created_at::DATE AS entry_day, sum(full_price) AS billed
FROM order_entries
GROUP BY ALL
