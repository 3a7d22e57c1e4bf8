-- Every row of the billing tables as a list of texts.
SELECT 'patient' AS table_name, [patient_id::TEXT, voided::TEXT, date_created::TEXT] AS cells FROM patient
UNION ALL SELECT 'person', [person_id::TEXT, birthdate::TEXT, gender] FROM person
UNION ALL SELECT 'services', [service_id::TEXT, name] FROM services
UNION ALL SELECT 'service_prices', [service_id::TEXT, price::TEXT, price_type, voided::TEXT]
FROM service_prices
UNION ALL SELECT 'order_entries', [patient_id::TEXT, service_id::TEXT, quantity::TEXT, full_price::TEXT,
                                   amount_paid::TEXT, order_date::TEXT, created_at::TEXT, cashier,
                                   voided::TEXT]
          FROM order_entries
UNION ALL SELECT 'receipts', [patient_id::TEXT, receipt_number, payment_stamp::TEXT] FROM receipts
