-- Each field of a sound tuple, with its text and, for a declared column, whether it fits the type.
WITH fields AS (
    SELECT file_id, line_no, tuple_no, table_name, names, generate_subscripts(fields, 1)::INT AS field_no,
           unnest(names) AS column_name, unnest(fields) AS raw_value
    FROM ${dump_tuples} WHERE len(fields) = len(names)
), decoded AS (
    SELECT * EXCLUDE (names), field_no = list_position(names, column_name) AS is_first,
           CASE WHEN raw_value = 'NULL' THEN NULL
                WHEN NOT starts_with(raw_value, '''') THEN raw_value
                WHEN NOT contains(raw_value, '\') THEN raw_value[2:-2]
                ELSE array_to_string(list_transform(
                    regexp_extract_all(raw_value[2:-2], '(?s)\\.|[^\\]+'),
                    lambda piece: CASE piece WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13)
                                             WHEN '\t' THEN chr(9)
                                             WHEN '\0' THEN chr(0) WHEN '\Z' THEN chr(26)
                                             ELSE if(starts_with(piece, '\'), piece[2:], piece) END), '')
           END AS value_text
    FROM fields
)
SELECT decoded.*, kind,
       CASE kind
           WHEN 'text' THEN true
           WHEN 'int' THEN regexp_full_match(value_text, '-?\d+') AND try_cast(value_text AS INT) IS NOT NULL
           WHEN 'money' THEN regexp_full_match(value_text, '-?\d+(\.\d\d?)?')
                             AND try_cast(value_text AS DECIMAL(18, 2)) IS NOT NULL
           WHEN 'date' THEN regexp_full_match(value_text, '\d{4}-\d\d-\d\d')
                            AND (year(try_cast(value_text AS DATE)) > 0) IS TRUE
           WHEN 'time' THEN regexp_full_match(value_text,
               '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                            AND (year(try_cast(value_text AS TIMESTAMP)) > 0) IS TRUE
           ELSE regexp_full_match(value_text, '-?\d+') AND try_cast(value_text AS BIGINT) IS NOT NULL
       END AS fits
FROM decoded LEFT JOIN ${declared_columns} USING (table_name, column_name)
