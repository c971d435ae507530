SELECT company_name AS request_key,
       'https://quotes.example/query?function=SYMBOL_SEARCH&keywords='
           || replace(replace(url_encode(company_name), '~', '%7E'), '%2A', '*') || '&datatype=json' AS url,
       count(*) AS n_rows
FROM companies
WHERE company_name NOT IN ('', 'N/A')
GROUP BY company_name
