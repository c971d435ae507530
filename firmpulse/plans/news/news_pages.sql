-- uses: recent_mentions
SELECT company_name, article_id,
       ((place - 1) // 100 + 1)::INTEGER AS page_no, ((place - 1) % 100 + 1)::INTEGER AS slot_no, pub_date, url
FROM recent_mentions
