WITH headed AS (
    SELECT section, section_no, title, unnest(string_split(headers, '|')) AS header,
           generate_subscripts(string_split(headers, '|'), 1)::INT AS column_no
    FROM ${write_report_bundle}
), named AS (
    SELECT *, lower(header).replace(' outstanding', '').replace(' ', '_') AS column_name FROM headed
)
SELECT [1, 1, 2, 2, 2, 3, 4, 5, 6, 7, 8][section_no] AS sheet_no, section, column_no, column_name, header,
       (2 + max(greatest(length(header), length(cell_text), if(column_no = 1, length(title), 0))))::INT
           AS width
FROM named LEFT JOIN ${consolidated_report} USING (section, column_name)
GROUP BY section_no, section, column_no, column_name, header
