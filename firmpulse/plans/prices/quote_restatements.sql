SELECT bar_id, symbol, trade_date, fetched_at,
       (lag(abs(adj_close)) OVER versions)::DECIMAL(24, 6) AS old_price, abs(adj_close)::DECIMAL(24, 6) AS new_price,
       lag(volume) OVER versions AS old_volume, volume AS new_volume,
       lead(bar_id) OVER versions IS NULL AS is_current
FROM (SELECT DISTINCT * FROM daily_bars)
WINDOW versions AS (PARTITION BY symbol, trade_date ORDER BY fetched_at, bar_id)
QUALIFY row_number() OVER versions > 1
    AND (old_price IS DISTINCT FROM new_price OR old_volume IS DISTINCT FROM new_volume)
