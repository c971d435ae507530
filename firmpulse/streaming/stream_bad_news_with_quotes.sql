-- uses: mentioning_articles, company_symbols, priced_bars
SELECT company_name, article_id, symbol, trade_date, pub_date, sentiment::DOUBLE AS sentiment, price::DOUBLE AS price
FROM mentioning_articles JOIN company_symbols USING (company_name) JOIN priced_bars USING (symbol)
WHERE sentiment <= -0.5 AND trade_date BETWEEN pub_date AND pub_date + 3
