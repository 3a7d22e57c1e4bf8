SELECT site_id, file_name, file_id, if(file_id IS NULL, 'no_dump', 'found') AS status,
       nullif(regexp_extract(
           file_name, '_backup_((?:Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day)\.sql\.gz$', 1), '') AS slot,
       modified_at, size_bytes, (DATE '2024-02-14' - modified_at::DATE)::INT AS age_days
FROM (SELECT DISTINCT site_id FROM backup_files)
LEFT JOIN (SELECT * FROM backup_files WHERE ends_with(file_name, '.sql.gz')) USING (site_id)
