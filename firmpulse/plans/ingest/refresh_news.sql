-- uses: search_results
SELECT translate(coalesce(COLUMNS(*), ''), chr(10) || ',;', ' ') AS "\0"
FROM (
    SELECT company_name AS Company_Name,
           entry ->> '$.title' AS Title,
           entry ->> '$.lang' AS "Language",
           entry ->> '$.url' AS URL,
           entry ->> '$.date' AS "Date",
           entry ->> '$.time' AS "Time",
           entry ->> '$.dateTime' AS publishedAt,
           entry ->> '$.image' AS Image,
           entry ->> '$.sentiment' AS Sentiment,
           entry ->> '$.shares' AS Shares,
           entry ->> '$.wgt' AS Article_Weight,
           entry ->> '$.source.title' AS "Source",
           entry ->> '$.source.ranking.importanceRank' AS Source_Rank,
           entry ->> '$.source.location.country.label.eng' AS Source_Location
    FROM company_aliases JOIN search_results ON request_key = company_name
    WHERE request_key NOT IN ('', 'N/A') AND is_latest
)
