-- uses: regional_returns
SELECT stock_region, trade_date, CASE WHEN daily_return > 0 THEN 'gain' ELSE 'loss' END AS side,
       row_number() OVER (PARTITION BY stock_region, trade_date, side ORDER BY abs(daily_return) DESC,
       symbol)::INTEGER AS rank_no,
       symbol, daily_return
FROM regional_returns
WHERE daily_return <> 0
QUALIFY rank_no <= 5
