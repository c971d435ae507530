-- The mentions that a search would find if it covered all days.
-- uses: mentioning_articles, blocked_sources
SELECT *
FROM mentioning_articles ANTI JOIN blocked_sources USING (source_uri)
WHERE pub_date IS NOT NULL AND lang IN ('eng', 'deu') AND data_type IN ('news', 'pr')
