-- Every response once, with its list of entries as JSON, or null if it has none.
WITH responses AS (
    SELECT 'symbols' AS kind, '$.bestMatches' AS path, 'ARRAY' AS shape, * FROM symbol_responses
    UNION
    SELECT 'quotes', '$."Time Series (Daily)"', 'OBJECT', * FROM quote_responses
    UNION
    SELECT 'news', '$.articles.results', 'ARRAY', * FROM news_responses
),
checked AS (
    SELECT *, CASE WHEN fetch_error IS NULL AND try(json_type(payload)) = 'OBJECT' THEN payload END AS document
    FROM responses
)
SELECT kind, response_id, request_key, fetched_at, payload, fetch_error,
       row_number() OVER (PARTITION BY kind, request_key ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_latest,
       document IS NOT NULL AS is_object,
       CASE WHEN json_type(document, path) = shape THEN json_extract(document, path) END AS content
FROM checked
