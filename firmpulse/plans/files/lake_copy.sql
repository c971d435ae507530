-- uses: file_cells
SELECT file_name, is_header,
       array_to_string(
           [
               CASE WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"' ELSE cell END
               FOR cell IN list_resize(cells, len(header), '')
           ],
           ','
       ) AS line_text
FROM file_cells
WHERE kind = 'extracts'
