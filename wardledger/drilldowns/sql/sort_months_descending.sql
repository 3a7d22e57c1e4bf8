SELECT year(order_date)::INT AS year, monthname(order_date) AS month, count(*) AS order_lines
FROM ${live_rows}
GROUP BY 1, 2
ORDER BY min(order_date) DESC NULLS LAST
