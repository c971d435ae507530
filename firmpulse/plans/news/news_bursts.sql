-- uses: mentioning_articles
WITH days AS (
    SELECT company_name, pub_date, count(*) AS n_articles,
           first(article_id ORDER BY wgt DESC NULLS LAST, article_id) AS lead_article_id,
           sum(count(*)) OVER (PARTITION BY company_name
               ORDER BY pub_date RANGE INTERVAL 30 DAYS PRECEDING) - count(*) AS n_before
    FROM mentioning_articles
    WHERE pub_date IS NOT NULL
    GROUP BY company_name, pub_date
)
SELECT company_name, pub_date, n_articles, n_before::DOUBLE / 30 AS baseline, lead_article_id
FROM days
WHERE n_articles >= 5 AND n_articles * 10 > n_before AND pub_date >= (SELECT min(pub_date) + 30 FROM articles)
