WITH children (relation, key, has_parent) AS (
    SELECT 'patient_person', patient_id, patient_id IN (SELECT person_id FROM person) FROM patient
    UNION ALL
    SELECT 'order_entries_patient', patient_id, patient_id IN (SELECT patient_id FROM patient)
    FROM order_entries
    UNION ALL
    SELECT 'receipts_patient', patient_id, patient_id IN (SELECT patient_id FROM patient) FROM receipts
    UNION ALL
    SELECT 'order_entries_services', service_id, service_id IN (SELECT service_id FROM services)
    FROM order_entries
    UNION ALL
    SELECT 'service_prices_services', service_id, service_id IN (SELECT service_id FROM services)
    FROM service_prices
    UNION ALL
    SELECT 'order_entries_live_tariff', service_id,
           service_id IN (SELECT service_id FROM service_prices WHERE voided = 0)
    FROM order_entries
), relations AS (
    SELECT unnest(['patient_person', 'order_entries_patient', 'receipts_patient', 'order_entries_services',
                   'service_prices_services', 'order_entries_live_tariff']) AS relation
)
SELECT relations.relation, count(children.relation) AS child_rows, child_rows - count(key) AS null_keys,
       count(key) FILTER (has_parent IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (has_parent IS NOT TRUE) AS orphan_keys
FROM relations LEFT JOIN children USING (relation)
GROUP BY relations.relation
