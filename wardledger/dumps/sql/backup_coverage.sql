SELECT site_id, count(*) FILTER (is_complete) AS usable_dumps,
       count(*) FILTER (NOT is_complete) AS broken_dumps,
       7 - count(DISTINCT modified_at::DATE)
           FILTER (is_complete AND modified_at::DATE BETWEEN '2024-02-07' AND '2024-02-13') AS nights_missed,
       max(modified_at) FILTER (is_complete AND modified_at <= '2024-02-14 12:00:00') AS newest_usable_at,
       date_sub('hour', newest_usable_at, TIMESTAMP '2024-02-14 12:00:00') AS hours_at_risk
FROM (SELECT DISTINCT site_id FROM backup_files) LEFT JOIN ${dump_files} USING (site_id)
GROUP BY site_id
