SELECT cashier, voided, count(*) AS order_lines, sum(full_price) AS billed
FROM order_entries
GROUP BY ALL
ORDER BY cashier NULLS FIRST, voided NULLS FIRST
