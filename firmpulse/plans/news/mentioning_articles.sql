-- uses: company_mentions
SELECT * FROM company_mentions JOIN distinct_articles USING (article_id)
