-- uses: eligible_articles
SELECT 'default' AS setting, article_id, title, body,
       source_info.title AS source_title, source_info.location.country.label.eng AS source_country
FROM eligible_articles
UNION ALL
SELECT 'narrow', article_id, title, substring(body, 1, 200), source_info.title, NULL
FROM eligible_articles
WHERE NOT is_duplicate AND NOT has_duplicate AND has_event AND rank_percentile BETWEEN 0 AND 50
