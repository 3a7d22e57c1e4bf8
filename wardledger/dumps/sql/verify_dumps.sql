WITH defined AS (
    SELECT file_id, count(DISTINCT table_name)::INT AS tables FROM ${table_definitions}
    WHERE table_name IN (SELECT table_name FROM ${declared_columns}) GROUP BY ALL
), tuples AS (
    SELECT file_id, count(*) AS found, count(*) FILTER (len(fields) = len(names)) AS good
    FROM ${dump_tuples} GROUP BY ALL
), malformed AS (
    SELECT file_id, count(*) AS lines FROM ${data_lines} WHERE tuples IS NULL GROUP BY ALL
)
SELECT file_id, site_id, line_count, coalesce(tables, 0) AS tables_defined, coalesce(good, 0) AS good_tuples,
       coalesce(found - good, 0) AS bad_tuples, coalesce(lines, 0) AS bad_lines,
       CASE WHEN line_count = 0 THEN 'empty' WHEN NOT is_complete THEN 'cut_off'
            WHEN tables_defined < 6 THEN 'missing_table' WHEN bad_tuples + bad_lines > 0 THEN 'damaged'
            ELSE 'ok' END AS status
FROM ${dump_files}
LEFT JOIN defined USING (file_id) LEFT JOIN tuples USING (file_id) LEFT JOIN malformed USING (file_id)
