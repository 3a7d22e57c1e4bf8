-- The tables that a dump defines, and of which it has no rejected line or tuple.
SELECT file_id, table_name FROM ${table_definitions}
EXCEPT
SELECT file_id, table_name FROM ${data_lines} WHERE tuples IS NULL OR names IS NULL
EXCEPT
SELECT file_id, table_name FROM ${dump_tuples} WHERE len(fields) <> len(names)
