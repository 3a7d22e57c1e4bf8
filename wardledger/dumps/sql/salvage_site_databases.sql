-- The latest row of each id from its table's base on, written out field by field.
WITH dumps AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY modified_at DESC, file_name DESC) AS age
    FROM ${dump_files}
), bases AS (
    SELECT site_id, table_name, min(age) AS base_age
    FROM dumps JOIN ${sound_tables} USING (file_id) WHERE is_complete GROUP BY ALL
), latest AS (
    SELECT site_id, table_name, row_id, file_id, modified_at, age,
           MAP {'patient_id': patient_id::TEXT, 'person_id': person_id::TEXT, 'service_id': service_id::TEXT,
                'voided': voided::TEXT, 'date_created': date_created::TEXT, 'birthdate': birthdate::TEXT,
                'gender': gender, 'name': name, 'price': price::TEXT, 'price_type': price_type,
                'quantity': quantity::TEXT, 'full_price': full_price::TEXT, 'amount_paid': amount_paid::TEXT,
                'order_date': order_date::TEXT, 'created_at': created_at::TEXT, 'cashier': cashier,
                'receipt_number': receipt_number, 'payment_stamp': payment_stamp::TEXT} AS cells
    FROM ${identified_rows} JOIN dumps USING (file_id) LEFT JOIN bases USING (site_id, table_name)
    WHERE base_age IS NULL OR age <= base_age
    QUALIFY age = min(age) OVER (PARTITION BY site_id, table_name, row_id)
), fields AS (
    SELECT *, cells[column_name] AS cell,
           CASE WHEN cell IS NULL THEN 'NULL'
                WHEN kind IN ('int', 'bigint', 'money') THEN cell
                WHEN kind = 'time' AND contains(cell, '.') THEN '''' || rpad(cell, 26, '0') || ''''
                ELSE '''' || regexp_replace(cell, '[\\''"]', '\\\0', 'g').replace(chr(10), '\n')
                    .replace(chr(13), '\r').replace(chr(0), '\0').replace(chr(26), '\Z') || ''''
           END AS field
    FROM latest JOIN ${declared_columns} USING (table_name)
)
SELECT site_id, table_name, row_id, file_id, modified_at AS dumped_at, age = 1 AS from_newest,
       '(' || string_agg(field, ',' ORDER BY column_no) || ')' AS tuple_text
FROM fields
GROUP BY ALL
