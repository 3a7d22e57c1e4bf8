WITH sound AS MATERIALIZED (SELECT file_id FROM ${sound_tables} WHERE table_name = 'order_entries')
SELECT site_id, earlier.file_id, created_at::DATE AS transaction_date,
       earlier.modified_at AS reported_at, later.modified_at AS restated_at,
       coalesce(sum(full_price) FILTER (line.file_id = earlier.file_id), 0) AS reported_total,
       coalesce(sum(full_price) FILTER (line.file_id = later.file_id), 0) AS restated_total,
       restated_total - reported_total AS difference,
       if(bool_and(earlier.file_id IN (FROM sound) AND later.file_id IN (FROM sound)), 'change', 'damage')
           AS cause
FROM ${usable_dumps} earlier
JOIN ${usable_dumps} later USING (site_id)
JOIN ${typed_rows} line ON line.file_id IN (earlier.file_id, later.file_id)
WHERE later.previous_file_id = earlier.file_id
  AND cashier IN ('1', '8', '9') AND created_at::DATE < earlier.modified_at::DATE
GROUP BY site_id, earlier.file_id, transaction_date, reported_at, restated_at
HAVING reported_total <> restated_total
