-- uses: mentioning_articles
SELECT company_name, time_bucket(INTERVAL 6 HOURS, published_at) - to_hours(hours_back) AS window_start,
       count(*) AS n_articles, avg(sentiment::DOUBLE) AS mean_sentiment
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM mentioning_articles)
WHERE ingested_at <= published_at + INTERVAL 72 HOURS
GROUP BY company_name, window_start
