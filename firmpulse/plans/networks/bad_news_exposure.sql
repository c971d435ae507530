-- uses: joint_counts
WITH RECURSIVE troubled AS (
    SELECT company_name
    FROM mentioning_articles
    GROUP BY company_name
    HAVING count(sentiment) >= 3
    ORDER BY (sum(sentiment) * 1000)::BIGINT / count(sentiment), company_name
    LIMIT 10
),
walks AS (
    SELECT company_name, 0 AS n_hops, company_name AS troubled_company FROM troubled
    UNION
    SELECT company_b, n_hops + 1, troubled_company
    FROM walks JOIN joint_counts ON company_a = company_name
    WHERE n_both >= 2 AND n_hops < (SELECT count(DISTINCT company_a) FROM joint_counts)
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY n_hops, troubled_company) = 1
