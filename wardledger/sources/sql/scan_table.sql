SELECT table_name, column_name, declared.column_no, count(found.column_no) AS row_count,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count
FROM ${declared_columns} declared LEFT JOIN ${billing_cells} found USING (table_name, column_no)
GROUP BY table_name, column_name, declared.column_no
