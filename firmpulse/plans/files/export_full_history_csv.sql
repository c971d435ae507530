-- uses: current_bars
SELECT array_to_string(
           [
               CASE WHEN regexp_matches(cell, '[;"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
                   ELSE coalesce(cell, '') END
               FOR cell IN [
                   company_name, company_id, stock_symbol, trade_date::VARCHAR,
                   replace(round(price, 2)::VARCHAR, '.', ','), volume::VARCHAR, stock_region, stock_currency
               ]
           ],
           ';'
       ) AS line_text
FROM tracked_symbols JOIN current_bars ON symbol = stock_symbol
WHERE stock_symbol NOT IN ('', 'N/A')
