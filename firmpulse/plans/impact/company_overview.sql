-- uses: recent_mentions, company_symbols, priced_bars
WITH holdings AS (
    SELECT company_name, count(*) AS n_held FROM company_symbols GROUP BY company_name
),
quotes AS (
    SELECT company_name, symbol, trade_date AS last_date, price::DOUBLE AS last_price
    FROM company_symbols JOIN priced_bars USING (symbol)
    WHERE trade_date <= DATE '2024-02-10'
    QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY trade_date DESC, symbol) = 1
),
news AS (
    SELECT company_name, count(*) AS n_found, avg(sentiment::DOUBLE) AS mean_sentiment,
           first(title ORDER BY place) AS latest_title
    FROM recent_mentions
    GROUP BY company_name
)
SELECT company_name, coalesce(n_held, 0) AS n_symbols, symbol, last_date, last_price,
       coalesce(n_found, 0) AS n_articles, mean_sentiment, latest_title
FROM (SELECT DISTINCT company_name FROM companies WHERE company_name NOT IN ('', 'N/A'))
LEFT JOIN holdings USING (company_name)
LEFT JOIN quotes USING (company_name)
LEFT JOIN news USING (company_name)
