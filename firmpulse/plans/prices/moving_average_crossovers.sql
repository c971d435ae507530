-- uses: priced_bars
WITH sums AS (
    SELECT *, sum(price) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING) AS sum_20,
           sum(price) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING) AS sum_50,
           sum_20 * 5 > sum_50 * 2 AS is_above
    FROM priced_bars
)
SELECT symbol, trade_date, CASE WHEN is_above THEN 'up' ELSE 'down' END AS direction,
       price::DOUBLE AS price, sum_20::DOUBLE / 20 AS average_20, sum_50::DOUBLE / 50 AS average_50
FROM sums
QUALIFY bar_no > 50 AND is_above <> lag(is_above) OVER (PARTITION BY symbol ORDER BY trade_date)
