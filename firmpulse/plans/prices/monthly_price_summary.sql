-- uses: priced_bars
WITH months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_bars,
           arg_min(price, trade_date)::DOUBLE AS first_price, arg_max(price, trade_date)::DOUBLE AS last_price,
           max(price)::DOUBLE AS high_price, min(price)::DOUBLE AS low_price,
           coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume,
           sum(price::DOUBLE * volume) FILTER (volume > 0) / total_volume AS weighted_price
    FROM priced_bars
    GROUP BY symbol, month_start
)
SELECT months.*, months.last_price / earlier.last_price - 1 AS month_return
FROM months
LEFT JOIN months AS earlier
    ON earlier.symbol = months.symbol AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
