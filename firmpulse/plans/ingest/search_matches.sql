-- Every match of every symbol search. A match is cut from the first defect of its response on.
-- uses: response_contents
WITH entries AS (
    SELECT response_id, request_key, fetched_at, is_latest,
           unnest(range(json_array_length(content)::BIGINT))::INTEGER + 1 AS match_no,
           unnest(json_extract(content, '$[*]')) AS entry
    FROM response_contents
    WHERE kind = 'symbols'
),
fields AS (
    SELECT * EXCLUDE (entry),
           entry ->> '$."1. symbol"' AS symbol,
           entry ->> '$."2. name"' AS stock_name,
           entry ->> '$."4. region"' AS region,
           entry ->> '$."8. currency"' AS currency,
           entry ->> '$."9. matchScore"' AS score_text
    FROM entries
),
scored AS (
    SELECT *,
           CASE WHEN regexp_full_match(score_text, '-?\d+(\.\d+)?') THEN score_text::DOUBLE END AS score,
           CASE WHEN regexp_full_match(score_text, '[-+.eE\d]+') THEN try_cast(score_text AS DOUBLE) END AS number,
           (symbol || stock_name || region || currency) IS NOT NULL AS is_complete
    FROM fields
)
SELECT *,
       bool_or(CASE WHEN number IS NULL THEN score_text IS DISTINCT FROM 'NaN' ELSE number > 0.299
           AND NOT is_complete END)
           OVER (PARTITION BY response_id ORDER BY match_no) AS is_cut
FROM scored
