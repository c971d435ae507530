-- uses: priced_bars
SELECT DISTINCT stock_region, symbol, trade_date, daily_return
FROM priced_bars JOIN tracked_symbols ON stock_symbol = symbol
WHERE stock_region NOT IN ('', 'N/A') AND daily_return IS NOT NULL
