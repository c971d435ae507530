-- The cells of every line of every file that has a header, beside that header.
WITH lines AS (
    SELECT 'extracts' AS kind, ';' AS mark, * FROM extract_lines
    UNION ALL
    SELECT 'quotes', ';', * FROM quote_file_lines
    UNION ALL
    SELECT 'news', ',', * FROM news_file_lines
),
split AS (
    SELECT kind, file_name, line_no,
           [
               CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
               FOR cell IN regexp_extract_all(line_text || mark, '("(?:[^"]|"")*"|[^' || mark || ']*)' || mark, 1)
           ] AS cells
    FROM lines
    WHERE line_text <> '' OR line_no = 1
)
SELECT kind, file_name, line_no, line_no = 1 AS is_header, header, cells
FROM split JOIN (SELECT kind, file_name, cells AS header FROM split WHERE line_no = 1) USING (kind, file_name)
