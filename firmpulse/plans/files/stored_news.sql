-- The rows of the news files, without the JSON record, whose spelling is open.
-- uses: file_cells
SELECT nullif(coalesce(COLUMNS(*), ''), 'nan') AS "\0"
FROM (
    SELECT cells[list_position(header, 'Company_Name')] AS Company_Name,
           cells[list_position(header, 'Title')] AS Title,
           cells[list_position(header, 'Language')] AS "Language",
           cells[list_position(header, 'URL')] AS URL,
           cells[list_position(header, 'Date')] AS "Date",
           cells[list_position(header, 'Time')] AS "Time",
           cells[list_position(header, 'publishedAt')] AS publishedAt,
           cells[list_position(header, 'Image')] AS Image,
           cells[list_position(header, 'Sentiment')] AS Sentiment,
           cells[list_position(header, 'Shares')] AS Shares,
           cells[list_position(header, 'Article_Weight')] AS Article_Weight,
           cells[list_position(header, 'Source')] AS "Source",
           cells[list_position(header, 'Source_Rank')] AS Source_Rank,
           cells[list_position(header, 'Source_Location')] AS Source_Location
    FROM file_cells
    WHERE kind = 'news' AND NOT is_header
)
