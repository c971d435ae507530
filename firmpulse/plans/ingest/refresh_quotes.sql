-- uses: series_days
SELECT company_name AS Company_Name, company_id AS Company_ID, stock_symbol AS Stock_Symbol,
       trade_date AS "Date", price AS Stock_price, volume AS Volume,
       stock_region AS Stock_Region, stock_currency AS Stock_Currency
FROM tracked_symbols JOIN series_days ON request_key = stock_symbol
WHERE request_key NOT IN ('', 'N/A') AND is_latest AND NOT is_cut AND trade_date IS NOT NULL
