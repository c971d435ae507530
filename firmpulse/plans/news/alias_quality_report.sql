-- uses: phrase_matches
SELECT phrase, count(DISTINCT company_name) AS n_companies, min(company_name) AS first_company,
       count(DISTINCT article_id) AS n_articles, count(DISTINCT article_id) FILTER (in_title) AS n_titles
FROM company_phrases LEFT JOIN phrase_matches USING (company_name, phrase)
GROUP BY phrase
