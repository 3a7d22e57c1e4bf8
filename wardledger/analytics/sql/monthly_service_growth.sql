WITH months AS (
    SELECT service_name, date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_lines
    FROM ${named_lines} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT now.*, (rank() OVER (PARTITION BY now.month_start ORDER BY now.order_lines DESC))::INT AS usage_rank,
       coalesce(month_ago.order_lines, 0) AS previous_month_lines,
       coalesce(year_ago.order_lines, 0) AS previous_year_lines,
       (now.order_lines - month_ago.order_lines) / month_ago.order_lines AS growth
FROM months now
LEFT JOIN months month_ago ON month_ago.service_name IS NOT DISTINCT FROM now.service_name
                          AND month_ago.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.service_name IS NOT DISTINCT FROM now.service_name
                         AND year_ago.month_start = now.month_start - INTERVAL 1 YEAR
