-- uses: priced_bars
SELECT bar.symbol, bar.trade_date, bar.price::DOUBLE AS price,
       earlier.trade_date AS previous_date, earlier.price::DOUBLE AS previous_price, bar.daily_return
FROM priced_bars AS bar JOIN priced_bars AS earlier ON earlier.symbol = bar.symbol AND earlier.bar_no = bar.bar_no - 1
WHERE abs(bar.price - earlier.price) * 20 >= earlier.price
