-- By brute force: every day's state is worked out from all that had arrived.
-- uses: company_symbols, wanted_mentions
WITH days AS (
    SELECT DISTINCT fetched_at::DATE AS as_of FROM daily_bars
),
known_bars AS (
    SELECT as_of, symbol, trade_date, arg_max_null(abs(adj_close), version_no) AS price
    FROM days JOIN (SELECT *, rank() OVER (ORDER BY fetched_at, bar_id) AS version_no FROM daily_bars)
        ON greatest(fetched_at::DATE, trade_date) <= as_of
    GROUP BY ALL
),
prices AS (
    SELECT as_of, symbol, max(trade_date) AS last_date, arg_max(price, trade_date)::DOUBLE AS last_price
    FROM known_bars WHERE price > 0 GROUP BY ALL
),
news AS (
    SELECT as_of, company_name, count(*) AS n_articles, avg(sentiment) AS mean_sentiment
    FROM days JOIN wanted_mentions ON ingested_at::DATE <= as_of AND pub_date BETWEEN as_of - 30 AND as_of
    GROUP BY ALL
)
SELECT company_name, symbol, as_of, last_date, last_price, coalesce(n_articles, 0) AS n_articles, mean_sentiment
FROM company_symbols CROSS JOIN days LEFT JOIN prices USING (symbol, as_of) LEFT JOIN news USING (company_name, as_of)
