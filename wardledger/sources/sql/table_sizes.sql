-- The rows, distinct rows and null cells of each billing table.
WITH distinct_counts (table_name, distinct_rows) AS (
    SELECT 'patient', count(*) FROM (SELECT DISTINCT * FROM patient)
    UNION ALL SELECT 'person', count(*) FROM (SELECT DISTINCT * FROM person)
    UNION ALL SELECT 'services', count(*) FROM (SELECT DISTINCT * FROM services)
    UNION ALL SELECT 'service_prices', count(*) FROM (SELECT DISTINCT * FROM service_prices)
    UNION ALL SELECT 'order_entries', count(*) FROM (SELECT DISTINCT * FROM order_entries)
    UNION ALL SELECT 'receipts', count(*) FROM (SELECT DISTINCT * FROM receipts)
)
SELECT table_name, row_count, distinct_rows, sum(null_count)::BIGINT AS null_cells
FROM distinct_counts JOIN ${scan_table} USING (table_name)
GROUP BY ALL
