-- uses: quote_records
SELECT Stock_Symbol AS symbol, "Date" AS trade_date, abs(Stock_price) AS price, records.Volume AS volume, file_name,
       count(*) OVER (PARTITION BY Stock_Symbol, "Date") AS n_records
FROM quote_records AS records
ANTI JOIN daily_bars ON daily_bars.symbol = Stock_Symbol AND daily_bars.trade_date = "Date"
WHERE Stock_Symbol NOT IN ('', 'N/A') AND "Date" IS NOT NULL AND Stock_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Stock_Symbol, "Date" ORDER BY file_name DESC, line_no DESC) = 1
