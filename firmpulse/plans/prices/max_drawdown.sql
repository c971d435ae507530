-- uses: priced_bars
WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak,
           1 - (price * 10000)::BIGINT / (peak * 10000)::BIGINT AS drawdown
    FROM priced_bars
),
worst AS (
    SELECT symbol, peak, drawdown, CASE WHEN drawdown > 0 THEN trade_date END AS trough_date
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_date) = 1
)
SELECT symbol, drawdown AS max_drawdown,
       max(trade_date) FILTER (trade_date < trough_date AND price = peak) AS peak_date, trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND price >= peak) AS recovery_date
FROM worst JOIN priced_bars USING (symbol)
GROUP BY symbol, drawdown, trough_date
