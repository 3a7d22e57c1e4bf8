WITH marked AS (
    SELECT *,
        (created_at <= lag(created_at) OVER (PARTITION BY cashier ORDER BY created_at) + INTERVAL 2 HOUR)
              IS NOT TRUE AS opens
    FROM order_entries WHERE cashier IS NOT NULL AND created_at IS NOT NULL
)
SELECT cashier, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS order_lines,
       coalesce(sum(full_price), 0) AS billed, coalesce(sum(amount_paid), 0) AS paid
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY cashier ORDER BY created_at) AS shift_no FROM marked)
GROUP BY cashier, shift_no
