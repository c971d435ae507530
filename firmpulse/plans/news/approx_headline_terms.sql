-- uses: distinct_articles
WITH titles AS (
    SELECT lang, date_trunc('week', pub_date)::DATE AS week_start,
           count(*) OVER (PARTITION BY lang, week_start) AS n_titles,
           list_distinct(regexp_extract_all(lower(title), '[\pL\pN]{4,}')) AS terms
    FROM distinct_articles
    WHERE pub_date IS NOT NULL AND title IS NOT NULL AND lang IN ('eng', 'deu')
)
SELECT lang, week_start, term, n_titles, count(*) AS n_estimated
FROM (SELECT *, unnest(terms) AS term FROM titles)
GROUP BY lang, week_start, term, n_titles
HAVING count(*) * 50 >= n_titles
