-- uses: recent_mentions
SELECT company_name, place::INTEGER AS rank_no, article_id, pub_date, title FROM recent_mentions WHERE place <= 100
