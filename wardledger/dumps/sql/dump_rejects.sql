SELECT file_id, line_no, tuple_no, column_name, 'bad_value' AS reason, raw_value
FROM ${dump_fields} WHERE kind IS NOT NULL AND is_first AND raw_value <> 'NULL' AND NOT fits
UNION ALL
SELECT file_id, line_no, tuple_no, NULL, 'field_count', NULL
FROM ${dump_tuples} WHERE len(fields) <> len(names)
UNION ALL
SELECT file_id, line_no, 0, NULL, if(tuples IS NULL, 'malformed_line', 'no_columns'), NULL
FROM ${data_lines} WHERE tuples IS NULL OR names IS NULL
