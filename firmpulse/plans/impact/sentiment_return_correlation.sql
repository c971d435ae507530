-- uses: mentioning_articles, company_symbols, priced_bars
WITH days AS (
    SELECT company_name, symbol, pub_date, (sum(sentiment) * 1000)::BIGINT / count(sentiment) AS tone
    FROM mentioning_articles JOIN company_symbols USING (company_name)
    WHERE sentiment IS NOT NULL
    GROUP BY company_name, symbol, pub_date
),
pairs AS (
    SELECT company_name, days.symbol, (later.bar_no - bar.bar_no)::INTEGER AS lag_bars, tone, later.daily_return AS move
    FROM days
    JOIN priced_bars AS bar ON bar.symbol = days.symbol AND bar.trade_date = pub_date
    JOIN priced_bars AS later ON later.symbol = bar.symbol AND later.bar_no - bar.bar_no IN (0, 1)
    WHERE later.daily_return IS NOT NULL
)
SELECT company_name, symbol, lag_bars, count(*) AS n_days,
       CASE WHEN min(tone) < max(tone) AND min(move) < max(move) THEN corr(tone, move) END AS correlation
FROM pairs
GROUP BY company_name, symbol, lag_bars
HAVING count(*) >= 10
