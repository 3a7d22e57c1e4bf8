SELECT service_id, service_name,
       sum(quantity)::BIGINT AS total_quantity,
       sum(amount_paid) AS total_amount_paid,
       sum(price::DECIMAL(38, 2) * quantity) AS expected_total_amount_paid,
       count(DISTINCT patient_id) FILTER (amount_paid < full_price) AS patients_with_balance,
       expected_total_amount_paid - total_amount_paid AS total_amount_overdue
FROM ${line_tariff_pairs}
GROUP BY service_id, service_name
ORDER BY service_id
