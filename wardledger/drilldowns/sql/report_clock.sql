SELECT table_name, TIMESTAMP '2024-02-14 12:00:00' AS report_time, latest, later_rows
FROM (
    SELECT 'patient', max(date_created), count(*) FILTER (date_created > '2024-02-14 12:00:00') FROM patient
    UNION ALL
    SELECT 'order_entries', max(created_at), count(*) FILTER (created_at > '2024-02-14 12:00:00')
    FROM order_entries
    UNION ALL
    SELECT 'receipts', max(payment_stamp), count(*) FILTER (payment_stamp > '2024-02-14 12:00:00')
    FROM receipts
) dated (table_name, latest, later_rows)
