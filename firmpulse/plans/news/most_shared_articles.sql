-- uses: mentioning_articles
WITH objects AS MATERIALIZED (
    SELECT article_id, shares FROM distinct_articles WHERE try(json_type(shares)) = 'OBJECT'
),
members AS (
    SELECT article_id, unnest(json_keys(shares)) AS network, unnest(json_extract(shares, '$.*'))::VARCHAR AS member
    FROM objects
),
totals AS (
    SELECT article_id, sum(member::BIGINT)::BIGINT AS total_shares,
           first(network ORDER BY member::BIGINT DESC, network) AS top_network
    FROM members
    WHERE regexp_full_match(member, '-?\d+(\.0+)?')
    GROUP BY article_id
)
SELECT company_name,
       row_number() OVER (PARTITION BY company_name ORDER BY total_shares DESC, article_id)::INTEGER AS rank_no,
       article_id, title, total_shares, top_network
FROM mentioning_articles JOIN totals USING (article_id)
WHERE total_shares > 0
QUALIFY rank_no <= 10
