-- uses: distinct_articles
WITH RECURSIVE families AS (
    SELECT article_id, CASE WHEN original_article_id IS NULL THEN 'complete' ELSE 'lost' END AS ending,
           article_id AS root_article_id, source_uri AS root_source_uri, 0 AS n_hops
    FROM distinct_articles
    WHERE original_article_id IS NULL OR original_article_id NOT IN (SELECT article_id FROM articles)
    UNION ALL
    SELECT copied.article_id, ending, root_article_id, root_source_uri, n_hops + 1
    FROM families JOIN distinct_articles AS copied ON copied.original_article_id = families.article_id
)
SELECT article_id, coalesce(ending, 'cycle') AS status, root_article_id, root_source_uri, n_hops, family_size
FROM distinct_articles
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_article_id) AS family_size FROM families) USING (article_id)
