WITH pairs AS (SELECT site_id, file_id, previous_file_id FROM ${usable_dumps} WHERE dump_no > 1),
defined AS (
    SELECT DISTINCT ON (file_id, table_name, column_name) * RENAME (file_id AS in_file)
    FROM (
        SELECT file_id, table_name, unnest(names) AS column_name, unnest(types) AS type,
               generate_subscripts(names, 1)::INT AS position
        FROM (SELECT DISTINCT ON (file_id, table_name) * FROM ${table_definitions} ORDER BY defined_at DESC)
    )
    ORDER BY position
)
SELECT site_id, file_id, previous_file_id, table_name, column_name,
       CASE WHEN older.position IS NULL THEN 'added' WHEN newer.position IS NULL THEN 'dropped'
            WHEN older.type <> newer.type THEN 'retyped' WHEN older.position <> newer.position THEN 'moved'
       END AS change_kind,
       older.type AS old_type, newer.type AS new_type, older.position AS old_position,
       newer.position AS new_position
FROM (SELECT * FROM pairs JOIN defined ON in_file = previous_file_id) older
FULL JOIN (SELECT * FROM pairs JOIN defined ON in_file = file_id) newer
USING (site_id, file_id, previous_file_id, table_name, column_name)
WHERE change_kind IS NOT NULL
