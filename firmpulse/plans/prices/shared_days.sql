-- The days that both the newest series and the history price, with the factor at their seam.
-- uses: fresh_bars, priced_bars
WITH days AS (
    SELECT symbol, fresh.price::DOUBLE / stored.price::DOUBLE AS ratio, fresh.price <> stored.price AS is_changed,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) <= 5 AS at_seam
    FROM fresh_bars AS fresh JOIN priced_bars AS stored USING (symbol, trade_date)
),
factors AS (
    SELECT symbol, median(ratio) AS factor FROM days WHERE at_seam GROUP BY symbol HAVING count(*) = 5
)
SELECT * FROM days LEFT JOIN factors USING (symbol)
