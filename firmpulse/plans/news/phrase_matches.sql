-- By brute force: every phrase is tried on every article.
-- uses: distinct_articles, company_phrases
WITH texts AS MATERIALIZED (
    SELECT article_id,
           concat(' ', lower(regexp_replace(title, '[^\pL\pN]+', ' ', 'g')), ' ') AS title,
           concat(' ', lower(regexp_replace(body, '[^\pL\pN]+', ' ', 'g')), ' ') AS body
    FROM distinct_articles
),
padded AS MATERIALIZED (
    SELECT *, ' ' || phrase || ' ' AS needle FROM company_phrases
)
SELECT company_name, phrase, article_id, contains(title, needle) AS in_title, contains(body, needle) AS in_body
FROM texts JOIN padded ON contains(title, needle) OR contains(body, needle)
