SELECT date_trunc('month', order_date)::DATE AS month_start, cashier, count(*) AS order_lines,
       count(*) FILTER (days > 0) AS late_lines, count(*) FILTER (days < 0) AS early_lines,
       max(days) AS max_lag_days, list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS p99_lag_days,
       coalesce(sum(full_price) FILTER (date_diff('month', order_date, created_at) <> 0), 0)
           AS billed_in_other_month
FROM (SELECT *, (created_at::DATE - order_date::DATE)::INT AS days FROM order_entries)
WHERE days IS NOT NULL
GROUP BY month_start, cashier
