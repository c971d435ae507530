-- uses: response_contents, listed_keys
WITH attempts AS (
    SELECT request_key, fetched_at, coalesce(len(json_keys(content)) > 0, false) AS is_good,
           bool_or(is_good) OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) AS is_made_good
    FROM response_contents
    WHERE kind = 'quotes'
),
symbols AS (
    SELECT request_key AS symbol, max(fetched_at) FILTER (is_good) AS last_good_at,
           count(*) FILTER (NOT is_made_good) AS n_failures
    FROM listed_keys LEFT JOIN attempts USING (request_key)
    WHERE kind = 'quotes'
    GROUP BY request_key
)
SELECT *, row_number() OVER (ORDER BY last_good_at NULLS FIRST, symbol) AS queue_no, (queue_no - 1) // 5 AS minute_no
FROM symbols
WHERE last_good_at IS NULL OR last_good_at < TIMESTAMP '2024-02-10'
