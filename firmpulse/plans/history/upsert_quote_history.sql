-- uses: union_quote_loads
SELECT symbol, trade_date, price, volume, fetched_at, origin
FROM (
    SELECT symbol, trade_date, price, volume, fetched_at, 'response' AS origin, response_id AS id FROM union_quote_loads
    UNION ALL
    SELECT symbol, trade_date, abs(adj_close), volume, fetched_at, 'history', bar_id FROM daily_bars
)
QUALIFY row_number()
    OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, origin = 'response' DESC, id DESC) = 1
