-- uses: distinct_articles, blocked_sources
SELECT *
FROM distinct_articles ANTI JOIN blocked_sources USING (source_uri)
WHERE pub_date BETWEEN DATE '2024-01-11' AND DATE '2024-02-10' AND lang IN ('eng', 'deu')
    AND data_type IN ('news', 'pr')
