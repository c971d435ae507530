-- uses: search_matches, company_symbols
WITH found AS (
    SELECT request_key AS company_name, symbol, max(score) AS best_score,
           row_number() OVER (PARTITION BY request_key ORDER BY max(score) DESC, symbol) = 1 AS is_first
    FROM search_matches
    WHERE is_latest AND score > 0.299 AND request_key NOT IN ('', 'N/A') AND symbol NOT IN ('', 'N/A')
    GROUP BY request_key, symbol
)
SELECT company_name, symbol,
       CASE WHEN found.symbol IS NULL THEN 'unconfirmed' WHEN kept.symbol IS NULL THEN 'proposed'
           ELSE 'confirmed' END AS status,
       best_score AS score, coalesce(is_first, false) AS is_best
FROM company_symbols AS kept FULL JOIN found USING (company_name, symbol)
