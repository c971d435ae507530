-- uses: mentioning_articles, company_symbols, priced_bars
WITH clear_days AS (
    SELECT company_name, symbol, pub_date, CASE WHEN sum(sentiment) > 0 THEN 'good' ELSE 'bad' END AS side
    FROM mentioning_articles JOIN company_symbols USING (company_name)
    WHERE pub_date IS NOT NULL
    GROUP BY company_name, symbol, pub_date
    HAVING abs(sum(sentiment)) >= 0.3 * count(sentiment)
),
abnormal AS (
    SELECT symbol, bar_no, daily_return - median(daily_return) OVER (PARTITION BY trade_date) AS excess
    FROM priced_bars
    WHERE daily_return IS NOT NULL
)
SELECT side, (abnormal.bar_no - anchor.bar_no)::INTEGER AS bar_offset, count(*) AS n_events,
       avg(excess) AS mean_abnormal_return
FROM clear_days
ASOF JOIN priced_bars AS anchor ON clear_days.symbol = anchor.symbol AND pub_date <= anchor.trade_date
JOIN abnormal ON abnormal.symbol = anchor.symbol AND abs(abnormal.bar_no - anchor.bar_no) <= 5
GROUP BY side, bar_offset
