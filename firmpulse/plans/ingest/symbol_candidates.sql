-- uses: search_matches
SELECT request_key, match_no, symbol, stock_name, region, currency, score,
       CASE
           WHEN score IS NULL THEN 'no_score'
           WHEN score <= 0.299 THEN 'below'
           WHEN NOT is_complete THEN 'incomplete'
           ELSE 'accepted'
       END AS verdict
FROM search_matches
WHERE is_latest
