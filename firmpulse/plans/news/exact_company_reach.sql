-- The true counts that the reach report estimates.
-- uses: mentioning_articles
SELECT DISTINCT company_name, pub_date, count(*) OVER span AS n_articles,
       count(DISTINCT source_uri) OVER span AS n_sources, count(DISTINCT url) OVER span AS n_urls
FROM mentioning_articles
WHERE pub_date IS NOT NULL
WINDOW span AS (PARTITION BY company_name ORDER BY pub_date RANGE INTERVAL 30 DAYS PRECEDING)
