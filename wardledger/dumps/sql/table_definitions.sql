-- Each CREATE TABLE with the names and types of its columns.
WITH bounds AS (
    SELECT opening.file_id, split_part(opening.line_text, '`', 2) AS table_name,
           opening.line_no AS defined_at, min(closing.line_no) AS closed_at
    FROM dump_lines opening JOIN dump_lines closing USING (file_id)
    WHERE regexp_full_match(opening.line_text, 'CREATE TABLE `[^`]+` \(')
      AND starts_with(closing.line_text, ')') AND closing.line_no > opening.line_no
    GROUP BY ALL
), column_lines AS (
    SELECT file_id, line_no, regexp_extract(line_text, '^  `([^`]+)`(?: ([^ ]*))?', ['name', 'type']) AS found
    FROM dump_lines WHERE regexp_matches(line_text, '^  `[^`]+`')
)
SELECT bounds.file_id, table_name, defined_at,
       coalesce(list(found.name ORDER BY line_no) FILTER (line_no IS NOT NULL), []) AS names,
       coalesce(list(found.type ORDER BY line_no) FILTER (line_no IS NOT NULL), []) AS types
FROM bounds
LEFT JOIN column_lines ON column_lines.file_id = bounds.file_id AND line_no BETWEEN defined_at AND closed_at
GROUP BY ALL
