-- The 24 declared columns of the billing tables.
WITH declarations (table_name, kinds) AS (
    VALUES ('patient', MAP {'patient_id': 'bigint', 'voided': 'int', 'date_created': 'time'}),
           ('person', MAP {'person_id': 'bigint', 'birthdate': 'date', 'gender': 'text'}),
           ('services', MAP {'service_id': 'bigint', 'name': 'text'}),
           ('service_prices', MAP {'service_id': 'bigint', 'price': 'money', 'price_type': 'text',
               'voided': 'int'}),
           ('order_entries', MAP {'patient_id': 'bigint', 'service_id': 'bigint', 'quantity': 'int',
                                  'full_price': 'money', 'amount_paid': 'money', 'order_date': 'time',
                                  'created_at': 'time', 'cashier': 'text', 'voided': 'int'}),
           ('receipts', MAP {'patient_id': 'bigint', 'receipt_number': 'text', 'payment_stamp': 'time'})
)
SELECT table_name, unnest(map_keys(kinds)) AS column_name,
       generate_subscripts(map_keys(kinds), 1)::INT AS column_no, unnest(map_values(kinds)) AS kind
FROM declarations
