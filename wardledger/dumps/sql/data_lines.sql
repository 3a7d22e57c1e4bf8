-- Each INSERT line with its table, its columns and, if it is well formed, the text of its tuples.
WITH inserts AS (
    SELECT file_id, line_no, split_part(line_text, '`', 2) AS table_name,
           regexp_extract(
               line_text,
               replace('(?s)^INSERT INTO `[^`]+` (?:\(`([^`]+(?:`, `[^`]+)*)`\) )?VALUES (\(@(?:,@)*\)(?:,\(@(?:,@)*\))*);$',
                       '@', '(?:NULL|-?\d+(?:\.\d+)?|''(?:[^''\\]|\\.)*'')'),
               ['own_names', 'tuples']) AS found
    FROM dump_lines WHERE starts_with(line_text, 'INSERT INTO ')
)
SELECT inserts.file_id, line_no, inserts.table_name, nullif(found.tuples, '') AS tuples,
       if(found.own_names <> '', string_split(found.own_names, '`, `'), defined.names) AS names
FROM inserts ASOF LEFT JOIN ${table_definitions} defined
  ON inserts.file_id = defined.file_id AND inserts.table_name = defined.table_name AND line_no > defined_at
