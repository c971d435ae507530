-- uses: search_results, company_phrases, blocked_sources, listed_keys
WITH results AS (
    SELECT request_key, fetched_at::DATE AS fetch_date,
           entry ->> '$.lang' AS lang, entry ->> '$.date' AS day, entry ->> '$.source.uri' AS host,
           ' ' || lower(regexp_replace(entry ->> '$.title', '[^\pL\pN]+', ' ', 'g')) || ' ' AS title,
           ' ' || lower(regexp_replace(entry ->> '$.body', '[^\pL\pN]+', ' ', 'g')) || ' ' AS body
    FROM search_results
    WHERE is_latest AND request_key IN (SELECT request_key FROM listed_keys WHERE kind = 'news')
),
checks AS (
    SELECT request_key,
           lang IN ('eng', 'deu') AS in_language,
           regexp_full_match(day, '\d{4}-\d\d-\d\d') AND fetch_date - try_cast(day AS DATE) BETWEEN 0 AND 30 AS in_span,
           host IN (SELECT source_uri FROM blocked_sources) AS is_blocked,
           EXISTS (
               SELECT 1 FROM company_phrases
               WHERE company_name = request_key
                 AND (contains(title, ' ' || phrase || ' ') OR contains(body, ' ' || phrase || ' '))
           ) AS is_mention
    FROM results
)
SELECT request_key AS company_name, count(*) AS n_results,
       count(*) FILTER (in_language IS NOT TRUE) AS n_wrong_language,
       count(*) FILTER (in_span IS NOT TRUE) AS n_out_of_span,
       count(*) FILTER (is_blocked) AS n_blacklisted,
       count(*) FILTER (NOT is_mention) AS n_unmentioned
FROM checks
GROUP BY request_key
