-- uses: union_quote_loads
SELECT symbol, trade_date, price, volume, response_id
FROM union_quote_loads
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, response_id DESC) = 1
