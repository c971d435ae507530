-- uses: key_statuses, resolve_symbols, refresh_quotes
WITH yields AS (
    SELECT 'symbols' AS kind, Company_Name AS request_key, count(*) AS n FROM resolve_symbols GROUP BY Company_Name
    UNION ALL
    SELECT 'quotes', Stock_Symbol, count(*) FROM refresh_quotes GROUP BY Stock_Symbol
    UNION ALL
    SELECT 'news', request_key, count(*)
    FROM company_aliases JOIN search_results ON request_key = company_name
    WHERE is_latest
    GROUP BY request_key
)
SELECT kind AS dataset,
       CASE WHEN count(n) = 0 THEN 'not_found' ELSE 'published' END AS status,
       count(request_key) AS n_keys, count(n) AS n_keys_with_rows, coalesce(sum(n), 0)::BIGINT AS n_rows
FROM (VALUES ('symbols'), ('quotes'), ('news')) AS datasets (kind)
LEFT JOIN listed_keys USING (kind)
LEFT JOIN yields USING (kind, request_key)
GROUP BY kind
