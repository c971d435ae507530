-- uses: mentioning_articles
SELECT DISTINCT ON (company_name, pub_date) company_name, pub_date,
       count(*) OVER day AS n_articles,
       count(sentiment) OVER day AS n_scored,
       avg(sentiment::DOUBLE) OVER day AS mean_sentiment,
       sum(sentiment::DOUBLE * wgt) FILTER (wgt > 0) OVER day
           / sum(wgt) FILTER (wgt > 0 AND sentiment IS NOT NULL) OVER day AS weighted_sentiment,
       count(*) OVER span AS n_articles_30d,
       avg(sentiment::DOUBLE) OVER span AS mean_sentiment_30d
FROM mentioning_articles
WHERE pub_date IS NOT NULL
WINDOW day AS (PARTITION BY company_name, pub_date),
       span AS (PARTITION BY company_name ORDER BY pub_date RANGE INTERVAL 30 DAYS PRECEDING)
