-- uses: file_cells
SELECT file_name,
       nullif(coalesce(cells[list_position(header, 'Company_Name')], ''), 'nan') AS company_name,
       nullif(coalesce(cells[list_position(header, 'Company_ID')], ''), 'nan') AS company_id,
       coalesce(company_name NOT IN ('', 'N/A'), false) AS is_valid
FROM file_cells
WHERE kind = 'extracts' AND NOT is_header AND list_has_all(header, ['Company_Name', 'Company_ID'])
