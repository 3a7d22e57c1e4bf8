WITH really AS (
    SELECT service_id, count(*) AS order_lines, coalesce(sum(amount_paid), 0) AS really_paid
    FROM order_entries WHERE voided = 0 GROUP BY service_id
), reported AS (
    SELECT service_id, count(*) AS pairs, sum(amount_paid) AS paid
    FROM ${line_tariff_pairs} GROUP BY service_id
)
SELECT service_id, order_lines, coalesce(pairs, 0) // order_lines AS times_counted, really_paid,
       coalesce(paid, 0) - really_paid AS overstated_by
FROM really LEFT JOIN reported USING (service_id)
WHERE times_counted <> 1
