-- The typed rows of the quote files, without the JSON record, whose spelling is open.
-- uses: quote_records
SELECT * EXCLUDE (file_name, line_no) FROM quote_records
