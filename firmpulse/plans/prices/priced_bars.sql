-- uses: current_bars
SELECT *, row_number() OVER by_day AS bar_no,
       (price * 10000)::BIGINT / lag((price * 10000)::BIGINT) OVER by_day - 1 AS daily_return
FROM current_bars
WHERE price > 0
WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
