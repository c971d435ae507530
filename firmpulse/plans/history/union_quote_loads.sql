-- uses: series_days
SELECT response_id, trade_date, request_key AS symbol, fetched_at, price, volume
FROM series_days
WHERE NOT is_cut AND trade_date IS NOT NULL
