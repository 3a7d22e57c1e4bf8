WITH hours AS (
    SELECT date_trunc('hour', created_at) AS start, count(*) AS lines, count(DISTINCT cashier) AS cashiers
    FROM order_entries WHERE created_at IS NOT NULL GROUP BY start
)
SELECT dayname(start) AS weekday, hour(start)::INT AS hour, count(*) AS days_open, avg(lines) AS mean_lines,
       max(lines) AS peak_lines, avg(cashiers) AS mean_cashiers,
       sum(lines) / nullif(sum(cashiers), 0) AS lines_per_cashier
FROM hours
GROUP BY ALL
