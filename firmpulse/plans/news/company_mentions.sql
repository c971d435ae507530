-- uses: phrase_matches
SELECT company_name, article_id, bool_or(in_title) AS in_title, bool_or(in_body) AS in_body
FROM phrase_matches
GROUP BY company_name, article_id
