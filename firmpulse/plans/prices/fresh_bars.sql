-- uses: union_quote_loads
SELECT symbol, trade_date, price, volume
FROM union_quote_loads
WHERE price > 0
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
