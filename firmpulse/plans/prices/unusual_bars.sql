-- uses: priced_bars
WITH medians AS (
    SELECT *, median(price::DECIMAL(30, 6)) OVER earlier AS usual_price,
           median(volume::DECIMAL(30, 6)) FILTER (volume > 0) OVER earlier AS usual_volume
    FROM priced_bars
    WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, trade_date, price::DOUBLE AS price, volume,
       usual_price::DOUBLE AS median_price, usual_volume::DOUBLE AS median_volume,
       medians.price > usual_price * 5 OR medians.price * 5 < usual_price AS price_outlier,
       coalesce(volume > usual_volume * 5, false) AS volume_spike
FROM medians
WHERE bar_no > 20 AND (price_outlier OR volume_spike)
