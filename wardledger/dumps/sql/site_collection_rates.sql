SELECT site_id, file_id, count(*) FILTER (voided = 0) AS live_lines,
       count(*) FILTER (voided = 0 AND full_price = 0) AS free_lines,
       count(*) FILTER (voided IS DISTINCT FROM 0) AS voided_lines,
       coalesce(sum(full_price) FILTER (voided = 0), 0) AS billed,
       coalesce(sum(amount_paid) FILTER (voided = 0), 0) AS paid,
       paid::DOUBLE / nullif(billed, 0) AS collection_rate
FROM ${typed_rows} JOIN ${usable_dumps} USING (file_id)
WHERE table_name = 'order_entries' AND next_modified_at IS NULL
GROUP BY site_id, file_id
