-- uses: company_mentions
WITH terms AS (
    SELECT DISTINCT article_id, unnest(regexp_extract_all(lower(concat(title, ' ', body)), '[\pL\pN]{4,}')) AS term
    FROM distinct_articles
),
rarity AS (
    SELECT term, ln((SELECT count(*) FROM distinct_articles) / count(*)) AS weight FROM terms GROUP BY term
),
own_words AS (
    SELECT company_name, unnest(string_split(phrase, ' ')) AS term FROM company_phrases
),
scored AS (
    SELECT company_name, term, count(*) AS n_articles, count(*) * weight AS score
    FROM company_mentions JOIN terms USING (article_id) JOIN rarity USING (term)
    ANTI JOIN own_words USING (company_name, term)
    GROUP BY company_name, term, weight
    HAVING count(*) >= 2
)
SELECT company_name,
       row_number() OVER (PARTITION BY company_name ORDER BY round(score, 9) DESC, term)::INTEGER AS rank_no,
       term, n_articles, score
FROM scored
QUALIFY rank_no <= 10
