-- The report of one hospital, evaluated for each site over that site's restored rows.
WITH picks AS (
    SELECT site_id, file_id FROM ${pick_snapshot}
    WHERE rule = 'name' AND file_id IN (SELECT file_id FROM ${usable_dumps})
), restored AS MATERIALIZED (
    SELECT * FROM ${restore_dump} WHERE file_id IN (SELECT file_id FROM picks)
)
SELECT picks.*, report.*
FROM picks, LATERAL (
    WITH own AS NOT MATERIALIZED (SELECT * FROM restored WHERE restored.file_id = picks.file_id),
         patient AS NOT MATERIALIZED (
             SELECT patient_id, voided, date_created FROM own WHERE table_name = 'patient'),
         person AS NOT MATERIALIZED (
             SELECT person_id, birthdate, gender FROM own WHERE table_name = 'person'),
         services AS NOT MATERIALIZED (SELECT service_id, name FROM own WHERE table_name = 'services'),
         service_prices AS NOT MATERIALIZED (
             SELECT service_id, price, price_type, voided FROM own WHERE table_name = 'service_prices'),
         order_entries AS NOT MATERIALIZED (
             SELECT patient_id, service_id, quantity, full_price, amount_paid, order_date, created_at,
                    cashier, voided
             FROM own WHERE table_name = 'order_entries'),
         receipts AS NOT MATERIALIZED (
             SELECT patient_id, receipt_number, payment_stamp FROM own WHERE table_name = 'receipts')
    SELECT * FROM ${consolidated_report}
) report
