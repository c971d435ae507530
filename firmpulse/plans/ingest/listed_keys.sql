-- The distinct usable keys of the three lists.
SELECT *
FROM (
    SELECT 'symbols' AS kind, company_name AS request_key FROM companies
    UNION
    SELECT 'quotes', stock_symbol FROM tracked_symbols
    UNION
    SELECT 'news', company_name FROM company_aliases
)
WHERE request_key NOT IN ('', 'N/A')
