-- uses: mentioning_articles
WITH placed AS (
    SELECT coalesce(source_info.location.country.label.eng, '') AS source_country,
           date_trunc('month', pub_date)::DATE AS month_start, company_name,
           count(DISTINCT article_id) OVER (PARTITION BY source_country, month_start) AS n_total
    FROM mentioning_articles
    WHERE pub_date IS NOT NULL
)
SELECT source_country, month_start, company_name, count(*) AS n_articles, count(*) / n_total AS voice_share,
       rank() OVER (PARTITION BY source_country, month_start ORDER BY count(*) DESC)::INTEGER AS rank_no
FROM placed
GROUP BY source_country, month_start, company_name, n_total
