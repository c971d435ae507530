-- Every ordered pair of companies that an article names together.
-- uses: mentioning_articles
WITH named AS (
    SELECT company_name, article_id, pub_date, count(*) OVER (PARTITION BY company_name) AS n_own
    FROM mentioning_articles
)
SELECT a.company_name AS company_a, b.company_name AS company_b, count(*) AS n_both,
       a.n_own + b.n_own - count(*) AS n_either, max(a.pub_date) AS last_date
FROM named AS a JOIN named AS b ON a.article_id = b.article_id AND a.company_name <> b.company_name
GROUP BY company_a, company_b, a.n_own, b.n_own
