SELECT stock_symbol AS request_key,
       'https://quotes.example/query?function=TIME_SERIES_DAILY_ADJUSTED&symbol='
           || stock_symbol || '&outputsize=compact&datatype=json' AS url,
       count(*) AS n_rows, count(DISTINCT company_name) AS n_companies
FROM tracked_symbols
WHERE stock_symbol NOT IN ('', 'N/A')
GROUP BY stock_symbol
