-- uses: joint_counts
WITH RECURSIVE links AS (
    SELECT company_a, company_b, n_both / sum(n_both) OVER (PARTITION BY company_a) AS share,
           1 / count(DISTINCT company_a) OVER () AS uniform
    FROM joint_counts
),
steps AS (
    SELECT 0 AS step, company_a AS company_name, count(*) AS n_links, uniform AS influence
    FROM links GROUP BY company_a, uniform
    UNION ALL
    SELECT step + 1, company_b, count(*), 0.15 * uniform + 0.85 * sum(influence * share)
    FROM steps JOIN links ON company_a = company_name
    WHERE step < 20
    GROUP BY step, company_b, uniform
)
SELECT company_name, n_links, influence FROM steps WHERE step = 20
