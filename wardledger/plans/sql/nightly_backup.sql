SELECT unnest(['primary', 'replica']) AS location, table_name, 'Wednesday' AS slot,
       TIMESTAMP '2024-02-14 12:00:00' AS taken_at, row_count, distinct_rows, null_cells
FROM ${table_sizes}
