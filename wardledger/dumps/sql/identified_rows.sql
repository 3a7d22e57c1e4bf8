-- The last row of each id in each dump, with all its declared values as one comparable text.
SELECT *, to_json([patient_id::TEXT, person_id::TEXT, service_id::TEXT, voided::TEXT, date_created::TEXT,
                   birthdate::TEXT, gender, name, price::TEXT, price_type, quantity::TEXT, full_price::TEXT,
                   amount_paid::TEXT, order_date::TEXT, created_at::TEXT, cashier, receipt_number,
                   payment_stamp::TEXT])::TEXT AS content
FROM ${typed_rows}
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, table_name, row_id ORDER BY line_no DESC, tuple_no DESC) = 1
