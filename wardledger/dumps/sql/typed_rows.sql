-- The restored rows of the billing tables, each with its row id.
WITH texts AS (
    SELECT file_id, line_no, tuple_no, table_name,
           map_from_entries(list((column_name, value_text))
               FILTER (is_first AND fits AND kind IS NOT NULL)) AS text,
           any_value(value_text) FILTER (is_first AND fits AND column_name = MAP {
               'patient': 'patient_id', 'person': 'person_id', 'services': 'service_id',
               'service_prices': 'price_id',
               'order_entries': 'order_entry_id', 'receipts': 'receipt_id'}[table_name]) AS row_id
    FROM ${dump_fields}
    WHERE table_name IN (SELECT table_name FROM ${declared_columns})
    GROUP BY ALL
)
SELECT file_id, line_no, tuple_no, table_name, row_id::BIGINT AS row_id,
       text['patient_id']::BIGINT AS patient_id, text['person_id']::BIGINT AS person_id,
       text['service_id']::BIGINT AS service_id, text['voided']::INT AS voided,
       text['date_created']::TIMESTAMP AS date_created, text['birthdate']::DATE AS birthdate,
       text['gender'] AS gender, text['name'] AS name, text['price']::DECIMAL(18, 2) AS price,
       text['price_type'] AS price_type, text['quantity']::INT AS quantity,
       text['full_price']::DECIMAL(18, 2) AS full_price, text['amount_paid']::DECIMAL(18, 2) AS amount_paid,
       text['order_date']::TIMESTAMP AS order_date, text['created_at']::TIMESTAMP AS created_at,
       text['cashier'] AS cashier, text['receipt_number'] AS receipt_number,
       text['payment_stamp']::TIMESTAMP AS payment_stamp
FROM texts
