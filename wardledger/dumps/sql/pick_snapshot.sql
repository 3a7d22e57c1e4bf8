WITH dumps AS (SELECT *, max(modified_at) OVER (PARTITION BY site_id) AS latest FROM ${dump_files}),
picks AS (
    (SELECT DISTINCT ON (site_id) 'name' AS rule, * FROM dumps ORDER BY file_name DESC)
    UNION ALL
    (SELECT DISTINCT ON (site_id) 'time', * FROM dumps ORDER BY modified_at DESC, file_name DESC)
    UNION ALL
    (SELECT DISTINCT ON (site_id) 'time_complete', * FROM dumps WHERE is_complete
     ORDER BY modified_at DESC, file_name DESC)
)
SELECT site_id, rule, file_id, file_name, modified_at, (latest::DATE - modified_at::DATE)::INT AS days_stale
FROM (SELECT DISTINCT site_id, unnest(['name', 'time', 'time_complete']) AS rule FROM backup_files)
LEFT JOIN picks USING (site_id, rule)
