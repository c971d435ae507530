SELECT DISTINCT ON (article_id) * FROM articles
