WITH pairs AS (SELECT site_id, file_id, previous_file_id FROM ${usable_dumps} WHERE dump_no > 1),
held AS (SELECT file_id AS in_file, table_name, row_id, content FROM ${identified_rows}),
compared AS (
    SELECT file_id, table_name, older.content AS old_content, newer.content AS new_content
    FROM (SELECT * FROM pairs JOIN held ON in_file = previous_file_id) older
    FULL JOIN (SELECT * FROM pairs JOIN held ON in_file = file_id) newer USING (file_id, table_name, row_id)
)
SELECT site_id, file_id, previous_file_id, table_name,
       count(new_content) FILTER (old_content IS NULL) AS inserted,
       count(old_content) FILTER (new_content IS NULL) AS deleted,
       count(*) FILTER (old_content <> new_content) AS changed,
       count(*) FILTER (old_content = new_content) AS unchanged
FROM (SELECT *, unnest(['patient', 'person', 'services', 'service_prices', 'order_entries', 'receipts'])
                AS table_name
      FROM pairs)
LEFT JOIN compared USING (file_id, table_name)
GROUP BY ALL
