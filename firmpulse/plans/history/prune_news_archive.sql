-- uses: search_results, blocked_sources, written_names
WITH archive AS (
    SELECT request_key AS company_name, entry ->> '$.url' AS url, entry ->> '$.source.uri' AS source_uri,
           fetched_at AS last_seen, entry ->> '$.title' AS title
    FROM search_results
    WHERE url <> ''
    QUALIFY row_number() OVER (PARTITION BY request_key, url ORDER BY fetched_at DESC, response_id DESC, place) = 1
)
SELECT *, CASE
    WHEN company_name NOT IN (SELECT company_name FROM written_names) THEN 'untracked'
    WHEN source_uri IN (SELECT source_uri FROM blocked_sources) THEN 'blacklisted'
    ELSE 'kept'
END AS status
FROM archive
