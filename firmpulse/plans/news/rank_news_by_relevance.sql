-- uses: phrase_matches, eligible_articles
WITH texts AS (
    SELECT company_name, article_id, pub_date, string_split(phrase, ' ') AS name,
           regexp_extract_all(lower(coalesce(title, '')), '[\pL\pN]+') AS title,
           regexp_extract_all(lower(coalesce(body, '')), '[\pL\pN]+') AS body
    FROM phrase_matches JOIN eligible_articles USING (article_id)
),
hits AS (
    SELECT company_name, article_id, pub_date,
           list_unique(flatten(list([i FOR i IN range(len(title)) IF title[i + 1:i + len(name)] = name])))
               AS title_hits,
           list_unique(flatten(list([i FOR i IN range(len(body)) IF body[i + 1:i + len(name)] = name]))) AS body_hits
    FROM texts
    GROUP BY company_name, article_id, pub_date
)
SELECT company_name, article_id,
       row_number() OVER (
           PARTITION BY company_name ORDER BY title_hits DESC, body_hits DESC, pub_date DESC, article_id
       )::INTEGER AS rank_no,
       title_hits::INTEGER AS title_hits, body_hits::INTEGER AS body_hits
FROM hits
QUALIFY rank_no <= 100
