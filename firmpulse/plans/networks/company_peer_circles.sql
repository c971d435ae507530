-- uses: joint_counts
WITH RECURSIVE ties AS (
    SELECT company_a, company_b, n_both FROM joint_counts WHERE n_both >= 2 AND n_both * 20 >= n_either
),
ballots AS (
    SELECT * FROM ties
    UNION ALL
    SELECT company_a, company_a, max(n_both) FROM ties GROUP BY company_a
),
steps AS (
    SELECT DISTINCT 0 AS step, company_a AS company_name, company_a AS circle_name FROM ties
    UNION ALL
    SELECT step + 1, company_b, first(circle_name ORDER BY votes DESC, circle_name)
    FROM (
        SELECT step, company_b, circle_name, sum(n_both) AS votes
        FROM steps JOIN ballots ON company_a = company_name
        WHERE step < 10
        GROUP BY step, company_b, circle_name
    )
    GROUP BY step, company_b
)
SELECT company_name, circle_name, count(*) OVER (PARTITION BY circle_name) AS circle_size FROM steps WHERE step = 10
