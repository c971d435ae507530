-- uses: priced_bars
SELECT symbol, trade_date, price::DOUBLE AS price, daily_return,
       CASE WHEN bar_no > 20 THEN
           stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING) * sqrt(252)
       END AS volatility_20
FROM priced_bars
