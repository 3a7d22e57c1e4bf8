WITH picked AS (
    SELECT site_id, file_id, file_name = max(file_name) OVER (PARTITION BY site_id) AS by_name,
           next_modified_at IS NULL AS is_newest
    FROM ${usable_dumps}
)
SELECT site_id, created_at::DATE AS transaction_date,
       coalesce(sum(full_price) FILTER (by_name), 0) AS by_name_total,
       coalesce(sum(full_price) FILTER (is_newest), 0) AS newest_total,
       newest_total - by_name_total AS difference
FROM ${typed_rows} JOIN picked USING (file_id)
WHERE (by_name OR is_newest) AND cashier IN ('1', '8', '9')
  AND created_at >= '2024-01-15' AND created_at <= '2024-02-14 23:59:59'
GROUP BY site_id, transaction_date
