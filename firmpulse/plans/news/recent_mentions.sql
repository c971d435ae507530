-- Each company's eligible articles, with their place from the newest on.
-- uses: company_mentions, eligible_articles
SELECT *, row_number()
    OVER (PARTITION BY company_name ORDER BY pub_date DESC, published_at DESC NULLS LAST, article_id) AS place
FROM company_mentions JOIN eligible_articles USING (article_id)
