-- The typed rows of the quote files, each with its place.
-- uses: file_cells
WITH named AS (
    SELECT file_name, line_no,
           cells[list_position(header, 'Company_Name')] AS Company_Name,
           cells[list_position(header, 'Company_ID')] AS Company_ID,
           cells[list_position(header, 'Stock_Symbol')] AS Stock_Symbol,
           cells[list_position(header, 'Date')] AS "Date",
           cells[list_position(header, 'Stock_price')] AS Stock_price,
           cells[list_position(header, 'Volume')] AS Volume,
           cells[list_position(header, 'Stock_Region')] AS Stock_Region,
           cells[list_position(header, 'Stock_Currency')] AS Stock_Currency
    FROM file_cells
    WHERE kind = 'quotes' AND NOT is_header
)
SELECT * REPLACE (
    try_cast(regexp_extract("Date", '^\d{4}-\d\d-\d\d$') AS DATE) AS "Date",
    try_cast(replace(regexp_extract(Stock_price, '^-?\d+(,\d+)?$'), ',', '.') AS DECIMAL(24, 6)) AS Stock_price,
    try_cast(regexp_extract(Volume, '^(-?\d+)(,0+)?$', 1) AS BIGINT) AS Volume
)
FROM (
    SELECT file_name, line_no, nullif(coalesce(COLUMNS(* EXCLUDE (file_name, line_no)), ''), 'nan') AS "\0" FROM named
)
