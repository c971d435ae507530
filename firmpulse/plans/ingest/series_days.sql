-- Every day of every series, in its first place and with its last value.
-- uses: response_contents
WITH entries AS (
    SELECT response_id, request_key, fetched_at, is_latest,
           unnest(range(len(json_keys(content)))) AS place,
           unnest(json_keys(content)) AS day_key,
           unnest(json_extract(content, '$.*')) AS entry
    FROM response_contents
    WHERE kind = 'quotes'
),
days AS (
    SELECT response_id, request_key, fetched_at, is_latest, day_key,
           min(place) AS first_place,
           arg_max(entry, place) ->> '$."5. adjusted close"' AS price_text,
           arg_max(entry, place) ->> '$."6. volume"' AS volume_text
    FROM entries
    GROUP BY ALL
)
SELECT *,
       CASE WHEN regexp_full_match(day_key, '\d{4}-\d\d-\d\d') THEN try_cast(day_key AS DATE) END AS trade_date,
       CASE WHEN regexp_full_match(price_text, '-?\d+(\.\d+)?') THEN abs(price_text::DECIMAL(24, 6)) END AS price,
       CASE WHEN regexp_full_match(volume_text, '-?\d+(\.0+)?') THEN volume_text::BIGINT END AS volume,
       bool_or(price_text IS NULL OR volume_text IS NULL) OVER (PARTITION BY response_id ORDER BY first_place) AS is_cut
FROM days
