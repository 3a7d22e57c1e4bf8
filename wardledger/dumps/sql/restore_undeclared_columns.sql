SELECT file_id, line_no, tuple_no, field_no, table_name, column_name, value_text
FROM ${dump_fields}
WHERE kind IS NULL AND raw_value <> 'NULL'
