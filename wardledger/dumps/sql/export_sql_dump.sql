WITH layouts AS (
    SELECT table_name, list(kind ORDER BY column_no) AS kinds FROM ${declared_columns} GROUP BY ALL
),
written AS (
    SELECT table_name, list_transform(cells, lambda cell, position:
        CASE WHEN cell IS NULL THEN 'NULL'
             WHEN kinds[position] IN ('int', 'bigint', 'money') THEN cell
             WHEN kinds[position] = 'time' AND contains(cell, '.') THEN '''' || rpad(cell, 26, '0') || ''''
             ELSE '''' || regexp_replace(cell, '[\\''"]', '\\\0', 'g')
                 .replace(chr(10), '\n').replace(chr(13), '\r').replace(chr(0), '\0').replace(chr(26), '\Z')
                     || ''''
        END) AS fields
    FROM ${billing_rows} JOIN layouts USING (table_name)
)
SELECT table_name, '(' || array_to_string(fields, ',') || ')' AS tuple_text, count(*) AS copies
FROM written
GROUP BY ALL
