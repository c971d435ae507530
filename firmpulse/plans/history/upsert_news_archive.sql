-- uses: search_results
WITH sightings AS (
    SELECT request_key AS company_name, entry ->> '$.url' AS url, response_id, fetched_at,
           arg_min(entry, place) AS article
    FROM search_results
    WHERE url <> ''
    GROUP BY company_name, url, response_id, fetched_at
)
SELECT company_name, url,
       min(fetched_at) OVER pair AS first_seen, fetched_at AS last_seen, count(*) OVER pair AS n_loads,
       article ->> '$.title' AS title, try_cast((article -> '$.sentiment')::VARCHAR AS DOUBLE) AS sentiment,
       article ->> '$.shares' AS shares
FROM sightings
WINDOW pair AS (PARTITION BY company_name, url)
QUALIFY row_number() OVER (PARTITION BY company_name, url ORDER BY fetched_at DESC, response_id DESC) = 1
