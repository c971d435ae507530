-- Every element of every news response.
-- uses: response_contents
SELECT response_id, request_key, fetched_at, is_latest,
       unnest(range(json_array_length(content)::BIGINT)) AS place,
       unnest(json_extract(content, '$[*]')) AS entry
FROM response_contents
WHERE kind = 'news'
