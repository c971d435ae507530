-- All deliveries that the article feed may announce. It picks one per company and url.
-- uses: search_results, blocked_sources
SELECT request_key AS company_name, entry ->> '$.url' AS url, response_id, entry ->> '$.title' AS title
FROM search_results ANTI JOIN blocked_sources ON source_uri = (entry ->> '$.source.uri')
WHERE url <> ''
