-- Every cell of the billing tables as text.
SELECT table_name, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell FROM ${billing_rows}
