-- uses: priced_bars
WITH RECURSIVE steps AS (
    SELECT symbol, trade_date, bar_no, price::DOUBLE AS ema_12, price::DOUBLE AS ema_26, 1::DOUBLE AS trend_signal
    FROM priced_bars
    WHERE bar_no = 1
    UNION ALL
    SELECT bar.symbol, bar.trade_date, bar.bar_no,
           ema_12 + 2 / 13 * (price::DOUBLE - ema_12) AS fast,
           ema_26 + 2 / 27 * (price::DOUBLE - ema_26) AS slow,
           trend_signal + 2 / 10 * (fast / slow - trend_signal)
    FROM steps JOIN priced_bars AS bar ON bar.symbol = steps.symbol AND bar.bar_no = steps.bar_no + 1
)
SELECT symbol, trade_date, ema_12, ema_26, ema_12 / ema_26 AS trend, trend_signal FROM steps
