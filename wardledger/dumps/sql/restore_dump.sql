SELECT * EXCLUDE (row_id) FROM ${typed_rows}
