-- uses: distinct_articles
SELECT pub_date, count(*) AS n_articles, count(*) FILTER (ingested_at::DATE > pub_date + 1) AS n_late,
       count(DISTINCT source_uri) AS n_sources, coalesce(sum(length(body)), 0)::BIGINT AS body_chars,
       max(ingested_at) AS last_ingested_at
FROM distinct_articles
WHERE pub_date IS NOT NULL
GROUP BY pub_date
