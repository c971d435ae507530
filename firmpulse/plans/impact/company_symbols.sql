SELECT DISTINCT company_name, stock_symbol AS symbol
FROM tracked_symbols
WHERE company_name NOT IN ('', 'N/A') AND stock_symbol NOT IN ('', 'N/A')
