-- uses: distinct_articles
SELECT copied.source_uri, original.source_uri AS original_source_uri, count(*) AS n_copies,
       avg((epoch_us(copied.published_at) - epoch_us(original.published_at)) / 1e6) AS mean_lag_seconds,
       count(*) / n_published AS copied_share
FROM (SELECT *, count(*) OVER (PARTITION BY source_uri) AS n_published FROM distinct_articles) AS copied
JOIN distinct_articles AS original ON original.article_id = copied.original_article_id
WHERE copied.source_uri <> original.source_uri
GROUP BY copied.source_uri, original.source_uri, n_published
