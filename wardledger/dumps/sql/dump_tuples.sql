-- Each tuple of a well-formed line, with its fields as written.
SELECT file_id, line_no, tuple_no::INT AS tuple_no, table_name, names,
       regexp_extract_all(tuple_text, '(?s)''(?:[^''\\]|\\.)*''|[^(),'']+') AS fields
FROM (
    SELECT * EXCLUDE (tuples), unnest(tuples) AS tuple_text, generate_subscripts(tuples, 1) AS tuple_no
    FROM (SELECT * REPLACE (regexp_extract_all(tuples, '(?s)\((?:''(?:[^''\\]|\\.)*''|[^()''])+\)') AS tuples)
          FROM ${data_lines})
)
