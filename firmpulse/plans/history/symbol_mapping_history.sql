-- uses: search_matches
WITH usable AS (
    SELECT request_key, response_id, fetched_at, row_number() OVER in_time AS place,
           lead(fetched_at) OVER in_time AS next_at
    FROM response_contents
    WHERE kind = 'symbols' AND content IS NOT NULL
    WINDOW in_time AS (PARTITION BY request_key ORDER BY fetched_at, response_id)
),
held AS (
    SELECT *, place - row_number() OVER (PARTITION BY request_key, symbol ORDER BY place) AS run
    FROM usable
    JOIN (SELECT DISTINCT response_id, symbol FROM search_matches WHERE score > 0.299 AND symbol IS NOT NULL)
        USING (response_id)
)
SELECT request_key AS company_name, symbol, first(response_id ORDER BY place) AS first_response_id,
       min(fetched_at) AS valid_from, last(next_at ORDER BY place) AS valid_to, count(*) AS n_responses
FROM held
GROUP BY request_key, symbol, run
