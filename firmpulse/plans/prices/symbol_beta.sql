-- uses: regional_returns
SELECT stock_region, symbol, count(*) AS n_days,
       CASE WHEN min(market) < max(market) THEN regr_slope(daily_return, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(daily_return) < max(daily_return)
           THEN corr(daily_return, market) END AS correlation
FROM (SELECT *, median(daily_return) OVER (PARTITION BY stock_region, trade_date) AS market FROM regional_returns)
GROUP BY stock_region, symbol
HAVING count(*) >= 60
