-- uses: priced_bars
WITH listed AS (
    SELECT stock_currency, stock_region, date_trunc('month', trade_date)::DATE AS month_start,
           symbol, trade_date, price::DOUBLE * volume AS traded
    FROM priced_bars JOIN tracked_symbols ON stock_symbol = symbol
    WHERE volume > 0 AND symbol NOT IN ('', 'N/A') AND stock_currency NOT IN ('', 'N/A')
        AND stock_region NOT IN ('', 'N/A')
)
SELECT grain, stock_currency, stock_region, month_start,
       count(DISTINCT symbol) AS n_symbols, count(*) AS n_bars, sum(traded) AS turnover
FROM (
    SELECT 'month' AS grain, * FROM listed
    UNION
    SELECT 'region', * REPLACE (NULL AS month_start) FROM listed
    UNION
    SELECT 'currency', * REPLACE (NULL AS stock_region, NULL AS month_start) FROM listed
)
GROUP BY grain, stock_currency, stock_region, month_start
