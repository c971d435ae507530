-- uses: resolve_symbols, series_days
SELECT Company_Name, Company_ID, Stock_Symbol,
       trade_date AS "Date", price AS Stock_price, volume AS Volume, Stock_Region, Stock_Currency
FROM resolve_symbols JOIN series_days ON request_key = Stock_Symbol
WHERE request_key NOT IN ('', 'N/A') AND is_latest AND NOT is_cut AND trade_date IS NOT NULL
