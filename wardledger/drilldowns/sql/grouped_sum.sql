SELECT service_id, count(*) AS order_lines, sum(quantity)::BIGINT AS quantity, sum(amount_paid) AS amount_paid
FROM ${live_rows}
GROUP BY service_id
