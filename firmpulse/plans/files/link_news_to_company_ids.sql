-- uses: stored_news
WITH names AS (
    SELECT Company_Name AS news_name, count(*) AS n_records
    FROM stored_news
    WHERE Company_Name NOT IN ('', 'N/A')
    GROUP BY Company_Name
)
SELECT news_name, n_records, list_sort(list_distinct(list(company_id))) AS company_ids,
       CASE count(DISTINCT company_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM names LEFT JOIN companies ON translate(company_name, chr(10) || ',;', ' ') = news_name AND company_id <> ''
GROUP BY news_name, n_records
