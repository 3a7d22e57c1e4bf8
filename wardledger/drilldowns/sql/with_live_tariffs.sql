SELECT service_id, patient_id, quantity, amount_paid, price, price_type
FROM order_entries JOIN service_prices USING (service_id, voided)
WHERE voided = 0
