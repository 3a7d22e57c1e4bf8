SELECT table_name, column_name,
       2 + greatest(length(column_name), max(
           CASE WHEN kind <> 'text' AND cell IN ('0', '0.00') THEN 0
                WHEN kind = 'time' AND contains(cell, '.') THEN 26
                ELSE length(cell) END))::INT AS width
FROM ${declared_columns} LEFT JOIN ${billing_cells} USING (table_name, column_no)
GROUP BY table_name, column_name
