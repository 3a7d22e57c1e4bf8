-- Each site's complete dumps in time order.
SELECT file_id, site_id, file_name, modified_at, row_number() OVER in_time AS dump_no,
       lag(file_id) OVER in_time AS previous_file_id, lead(modified_at) OVER in_time AS next_modified_at
FROM ${dump_files}
WHERE is_complete
WINDOW in_time AS (PARTITION BY site_id ORDER BY modified_at, file_name)
