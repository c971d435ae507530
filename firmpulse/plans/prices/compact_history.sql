-- uses: current_bars
SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC)::INTEGER AS recency,
       price::DECIMAL(24, 6) AS price, volume
FROM current_bars
QUALIFY recency <= 100
