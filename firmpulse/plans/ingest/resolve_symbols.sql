-- uses: search_matches
SELECT company_name AS Company_Name, company_id AS Company_ID,
       stock_name AS Stock_Name, symbol AS Stock_Symbol, region AS Stock_Region, currency AS Stock_Currency
FROM companies JOIN search_matches ON request_key = company_name
WHERE request_key NOT IN ('', 'N/A') AND is_latest AND NOT is_cut AND number > 0.299
