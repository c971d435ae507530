-- uses: shared_days
SELECT symbol, trade_date, coalesce(fresh.price::DOUBLE, stored.price::DOUBLE * coalesce(factor, 1)) AS price,
       if(fresh.price IS NULL, stored.volume, fresh.volume) AS volume, factor,
       if(fresh.price IS NULL, 'history', 'response') AS origin
FROM fresh_bars AS fresh
FULL JOIN priced_bars AS stored USING (symbol, trade_date)
LEFT JOIN (SELECT DISTINCT symbol, factor FROM shared_days) USING (symbol)
