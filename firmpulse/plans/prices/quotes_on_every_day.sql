-- uses: priced_bars
WITH calendar AS (
    SELECT symbol, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS quote_date
    FROM priced_bars
    GROUP BY symbol
)
SELECT calendar.symbol, quote_date, trade_date AS source_date, price::DECIMAL(24, 6) AS price,
       CASE WHEN quote_date > trade_date THEN 0 ELSE volume END AS volume, quote_date > trade_date AS is_filled
FROM calendar ASOF JOIN priced_bars ON calendar.symbol = priced_bars.symbol AND quote_date >= trade_date
