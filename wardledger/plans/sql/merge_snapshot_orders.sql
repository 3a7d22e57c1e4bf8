WITH appearances AS (
    SELECT *, coalesce(content <> lag(content) OVER (PARTITION BY site_id, row_id ORDER BY dump_no), false)
              AS revised
    FROM ${identified_rows} JOIN ${usable_dumps} USING (file_id)
    WHERE table_name = 'order_entries'
)
SELECT site_id, row_id AS order_entry_id, patient_id, service_id, quantity, full_price, amount_paid,
       order_date, created_at, cashier, voided, min(modified_at) OVER line AS first_seen_at,
       (count(*) FILTER (revised) OVER line)::INT AS revisions, next_modified_at IS NOT NULL AS is_deleted
FROM appearances
WINDOW line AS (PARTITION BY site_id, row_id)
QUALIFY dump_no = max(dump_no) OVER line
