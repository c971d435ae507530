-- uses: priced_bars
WITH calendar AS (
    SELECT symbol, day
    FROM (SELECT DISTINCT symbol FROM priced_bars), (SELECT DISTINCT trade_date AS day FROM priced_bars)
)
SELECT calendar.symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days, price::DOUBLE AS last_price,
       max(day) = (SELECT max(trade_date) FROM priced_bars) AS is_open
FROM calendar ASOF JOIN priced_bars ON calendar.symbol = priced_bars.symbol AND day >= trade_date
WHERE day > trade_date
GROUP BY calendar.symbol, trade_date, price
