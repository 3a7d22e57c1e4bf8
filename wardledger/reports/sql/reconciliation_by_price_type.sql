SELECT service_id, price_type,
       (SELECT count(*) FROM service_prices tariff
        WHERE tariff.voided = 0 AND tariff.service_id = pair.service_id
          AND tariff.price_type IS NOT DISTINCT FROM pair.price_type) AS live_tariffs,
       sum(quantity)::BIGINT AS total_quantity,
       sum(amount_paid) AS total_amount_paid,
       sum(price::DECIMAL(38, 2) * quantity) AS expected_total_amount_paid,
       count(DISTINCT patient_id) FILTER (amount_paid < full_price) AS patients_with_balance,
       expected_total_amount_paid - total_amount_paid AS total_amount_overdue
FROM ${line_tariff_pairs} pair
GROUP BY service_id, price_type
