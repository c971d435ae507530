-- uses: distinct_articles, blocked_sources
SELECT entry AS source_uri, n_entries,
       count(*) FILTER (a.source_uri = entry) AS n_blocked,
       count(*) FILTER (a.source_uri = entry AND pub_date BETWEEN DATE '2024-01-11'
           AND DATE '2024-02-10') AS n_blocked_recent,
       count(*) FILTER (a.source_uri <> entry) AS n_case_misses,
       max(pub_date) FILTER (a.source_uri = entry) AS last_date
FROM (SELECT source_uri AS entry, count(*) AS n_entries FROM blocked_sources WHERE source_uri <> '' GROUP BY source_uri)
LEFT JOIN distinct_articles AS a ON lower(a.source_uri) = lower(entry)
GROUP BY entry, n_entries
