-- By brute force: every short form is tried on every name and every article.
-- uses: company_mentions
WITH names AS (
    SELECT DISTINCT company_name, regexp_extract_all(lower(company_name), '[\pL\pN]+') AS words FROM written_names
),
forms AS (
    SELECT company_name, unnest([array_to_string(words[:n], ' ') FOR n IN range(1, len(words))]) AS phrase FROM names
),
free AS MATERIALIZED (
    SELECT *, ' ' || phrase || ' ' AS needle
    FROM forms
    WHERE NOT EXISTS (
        SELECT 1 FROM company_phrases AS other
        WHERE other.company_name <> forms.company_name
            AND contains(' ' || other.phrase || ' ', ' ' || forms.phrase || ' ')
    )
),
spaced AS MATERIALIZED (
    SELECT article_id, concat(' ', lower(regexp_replace(title, '[^\pL\pN]+', ' ', 'g')), ' | ',
                              lower(regexp_replace(body, '[^\pL\pN]+', ' ', 'g')), ' ') AS text
    FROM distinct_articles
)
SELECT company_name, phrase, count(*) AS n_articles, count(*) FILTER (in_title IS NULL) AS n_gained,
       min(article_id) FILTER (in_title IS NULL) AS example_article_id
FROM free JOIN spaced ON contains(text, needle) LEFT JOIN company_mentions USING (company_name, article_id)
GROUP BY company_name, phrase
HAVING n_gained > 0
