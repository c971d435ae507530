-- uses: recent_mentions
SELECT company_name, count(*) AS n_articles, count(*) FILTER (place > 100) AS n_left_out,
       count(DISTINCT source_uri) AS n_sources, max(pub_date) AS last_date
FROM recent_mentions
GROUP BY company_name
