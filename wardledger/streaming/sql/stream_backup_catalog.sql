SELECT site_id, count(*) AS dumps_seen, count(*) FILTER (is_complete) AS complete_dumps,
       sum(line_count)::BIGINT AS lines_seen,
       last(file_id ORDER BY modified_at, file_name) FILTER (is_complete) AS newest_file_id,
       max(modified_at) FILTER (is_complete) AS newest_modified_at
FROM ${dump_files}
WHERE line_count > 0
GROUP BY ALL
