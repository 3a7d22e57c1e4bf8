-- Within a run of equal tariffs, the dump number and the count of those appearances rise together.
WITH appearances AS (
    SELECT *, dump_no - row_number() OVER (PARTITION BY site_id, row_id, content ORDER BY dump_no) AS run
    FROM ${identified_rows} JOIN ${usable_dumps} USING (file_id)
    WHERE table_name = 'service_prices'
)
SELECT site_id, row_id AS price_id,
       (row_number() OVER (PARTITION BY site_id, row_id ORDER BY min(dump_no)))::INT AS version_no,
       service_id, price, price_type, voided,
       min(modified_at) AS valid_from, last(next_modified_at ORDER BY dump_no) AS valid_to
FROM appearances
GROUP BY site_id, row_id, service_id, price, price_type, voided, run
