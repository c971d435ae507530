-- uses: recent_mentions
SELECT translate(coalesce(COLUMNS(*)::VARCHAR, ''), chr(10) || ',;', ' ') AS "\0"
FROM (
    SELECT company_name AS Company_Name, title AS Title, lang AS "Language", url AS URL, pub_date AS "Date",
           strftime(published_at, '%H:%M:%S') AS "Time", strftime(published_at, '%Y-%m-%dT%H:%M:%SZ') AS publishedAt,
           image AS Image, sentiment AS Sentiment, shares AS Shares, wgt AS Article_Weight,
           source_info.title AS "Source", source_info.ranking.importance_rank AS Source_Rank,
           source_info.location.country.label.eng AS Source_Location
    FROM recent_mentions
    WHERE place <= 100
)
