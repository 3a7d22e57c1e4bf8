WITH lines AS (
    SELECT row_number() OVER () AS line_id, service_id, quantity, full_price
    FROM order_entries WHERE voided = 0 AND quantity > 0 AND full_price > 0
), nearest AS (
    SELECT service_id, full_price - price::DECIMAL(36, 2) * quantity AS gap
    FROM lines JOIN service_prices USING (service_id)
    WHERE voided = 0 AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY abs(gap), price) = 1
)
SELECT service_id, count(*) AS checked_lines, count(*) FILTER (gap = 0) AS on_tariff_lines,
       count(*) FILTER (gap > 0) AS over_lines, count(*) FILTER (gap < 0) AS under_lines,
       sum(greatest(gap, 0)) AS overcharged, sum(greatest(-gap, 0)) AS undercharged
FROM nearest
GROUP BY ALL
