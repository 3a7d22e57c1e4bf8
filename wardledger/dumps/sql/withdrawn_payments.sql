-- Every paid live line of a dump beside the same line, if any, in the site's next dump.
WITH lines AS MATERIALIZED (SELECT * FROM ${identified_rows} WHERE table_name = 'order_entries'),
sound AS MATERIALIZED (SELECT file_id FROM ${sound_tables} WHERE table_name = 'order_entries'),
compared AS (
    SELECT site_id, earlier.cashier, modified_at,
           CASE WHEN later.row_id IS NULL THEN if(pair.file_id IN (FROM sound), 'deleted', 'unverifiable')
                WHEN later.voided = 0 THEN 'lowered' ELSE 'voided'
           END AS change_kind,
           earlier.amount_paid::DECIMAL(38, 2)
               - if(later.voided = 0, coalesce(later.amount_paid, 0), 0) AS withdrawn
    FROM ${usable_dumps} pair
    JOIN lines earlier ON earlier.file_id = pair.previous_file_id
    LEFT JOIN lines later ON later.file_id = pair.file_id AND later.row_id = earlier.row_id
    WHERE earlier.voided = 0 AND earlier.amount_paid > 0
)
SELECT site_id, cashier, change_kind, count(*) AS changes, sum(withdrawn) AS amount_withdrawn,
       max(modified_at) AS last_noticed_at
FROM compared
WHERE withdrawn > 0
GROUP BY ALL
