SELECT *, concat_ws(',',
    if((patient_id IN (SELECT patient_id FROM patient)) IS NOT TRUE, 'unknown_patient', NULL),
    if((service_id IN (SELECT service_id FROM services)) IS NOT TRUE, 'unknown_service', NULL),
    if(service_id IN (SELECT service_id FROM services
                      EXCEPT SELECT service_id FROM service_prices WHERE voided = 0),
       'no_live_tariff', NULL),
    if(quantity IS NULL OR full_price IS NULL OR amount_paid IS NULL OR order_date IS NULL
        OR created_at IS NULL,
       'missing_value', NULL),
    if(quantity < 0 OR full_price < 0 OR amount_paid < 0, 'negative_value', NULL),
    if(order_date::DATE > '2024-02-14' OR created_at::DATE > '2024-02-14', 'future_date', NULL),
    if((voided IN (0, 1)) IS NOT TRUE, 'bad_void_flag', NULL)) AS reasons
FROM order_entries
WHERE reasons <> ''
