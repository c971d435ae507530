-- uses: distinct_articles, blocked_sources
SELECT source_uri,
       last(source_info.title ORDER BY ingested_at, article_id) AS source_title,
       last(source_info.location.country.label.eng ORDER BY ingested_at, article_id) AS source_country,
       count(*) AS n_articles,
       count(*) FILTER (is_duplicate) / count(*) AS duplicate_share,
       avg(sentiment)::DOUBLE AS mean_sentiment,
       median((epoch_us(ingested_at) - epoch_us(published_at)) / 1e6) AS median_delay_seconds,
       source_uri IN (SELECT source_uri FROM blocked_sources) AS is_blacklisted
FROM distinct_articles
WHERE source_uri IS NOT NULL
GROUP BY source_uri
