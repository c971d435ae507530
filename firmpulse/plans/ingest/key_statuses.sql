-- How the latest request for each listed key went.
-- uses: listed_keys, search_matches, series_days, search_results
WITH totals AS (
    SELECT 'symbols' AS kind, response_id, count(*) FILTER (NOT is_cut AND number > 0.299) AS n,
           bool_or(is_cut) AS was_cut
    FROM search_matches GROUP BY response_id
    UNION ALL
    SELECT 'quotes', response_id, count(*) FILTER (NOT is_cut), bool_or(is_cut) FROM series_days GROUP BY response_id
    UNION ALL
    SELECT 'news', response_id, count(*), false FROM search_results GROUP BY response_id
),
newest AS (
    SELECT * FROM response_contents LEFT JOIN totals USING (kind, response_id) WHERE is_latest
)
SELECT kind, request_key,
       CASE
           WHEN is_object IS NOT TRUE THEN 'failed'
           WHEN content IS NULL OR was_cut THEN 'malformed'
           WHEN coalesce(n, 0) = 0 THEN 'empty'
           ELSE 'ok'
       END AS status,
       coalesce(n, 0) AS n_rows
FROM listed_keys LEFT JOIN newest USING (kind, request_key)
