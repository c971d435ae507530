-- uses: series_days
SELECT response_id, day_key, field, request_key AS symbol,
       CASE WHEN raw_value IS NULL THEN 'missing' ELSE 'unreadable' END AS reason, raw_value
FROM (
    SELECT *, 'day' AS field, day_key AS raw_value FROM series_days WHERE trade_date IS NULL
    UNION ALL
    SELECT *, 'price', price_text FROM series_days WHERE price IS NULL AND price_text IS DISTINCT FROM ''
    UNION ALL
    SELECT *, 'volume', volume_text FROM series_days WHERE volume IS NULL AND volume_text IS DISTINCT FROM ''
)
