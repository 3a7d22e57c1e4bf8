-- The files that are named like dumps, with their number of lines and whether they are complete.
SELECT file_id, site_id, file_name, modified_at, count(line_no) AS line_count,
       coalesce(starts_with(arg_max(line_text, line_no), '-- Dump completed'), false) AS is_complete
FROM backup_files LEFT JOIN dump_lines USING (file_id)
WHERE ends_with(file_name, '.sql.gz')
GROUP BY ALL
