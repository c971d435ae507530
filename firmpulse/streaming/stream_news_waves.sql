-- uses: mentioning_articles
WITH pauses AS (
    SELECT *, published_at > lag(published_at)
        OVER (PARTITION BY company_name ORDER BY published_at) + INTERVAL 12 HOURS AS is_new
    FROM mentioning_articles
    WHERE published_at IS NOT NULL
)
SELECT company_name, min(published_at) AS first_at, max(published_at) AS last_at,
       count(*) AS n_articles, min(sentiment)::DOUBLE AS min_sentiment
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY company_name ORDER BY published_at) AS wave_no FROM pauses)
GROUP BY company_name, wave_no
