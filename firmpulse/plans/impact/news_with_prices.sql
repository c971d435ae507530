-- uses: mentioning_articles, company_symbols, priced_bars
SELECT company_name, article_id, news.symbol, pub_date,
       earlier.trade_date AS before_date, earlier.price::DOUBLE AS before_price,
       later.trade_date AS after_date, later.price::DOUBLE AS after_price,
       after_price / before_price - 1 AS price_change
FROM (SELECT * FROM mentioning_articles JOIN company_symbols USING (company_name) WHERE pub_date IS NOT NULL) AS news
ASOF LEFT JOIN priced_bars AS earlier ON news.symbol = earlier.symbol AND pub_date > earlier.trade_date
ASOF LEFT JOIN priced_bars AS later ON news.symbol = later.symbol AND pub_date <= later.trade_date
