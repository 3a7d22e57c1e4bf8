SELECT patient_id, service_id, order_date, quantity, full_price, amount_paid, name AS service_name, gender,
       coalesce(life_stage, 'Unknown') AS age_group, date_trunc('month', order_date)::DATE AS month_start,
       date_trunc('week', order_date)::DATE AS week_start, dayname(order_date) AS weekday_name,
       (full_price >= 1000) IS TRUE AS is_paying, (full_price = 0) IS TRUE AS is_free,
       (amount_paid < full_price) IS TRUE AS is_underpaid, full_price::DECIMAL(38, 2) - amount_paid AS balance
FROM order_entries LEFT JOIN services USING (service_id) LEFT JOIN ${known_patients} USING (patient_id)
WHERE order_entries.voided = 0
