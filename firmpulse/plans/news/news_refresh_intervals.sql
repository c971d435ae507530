-- uses: wanted_mentions
WITH timed AS MATERIALIZED (
    SELECT company_name, article_id, ingested_at, coalesce(published_at, pub_date::TIMESTAMP) AS moment
    FROM wanted_mentions
),
judged AS (
    SELECT company_name, moment,
           epoch_us(lead(moment, 100) OVER (PARTITION BY company_name ORDER BY moment)) - epoch_us(moment) AS span,
           (
               SELECT count(*) >= 100 FROM timed AS other
               WHERE other.company_name = timed.company_name
                   AND other.moment > timed.moment AND other.ingested_at <= timed.ingested_at
           ) AS is_hidden
    FROM timed
)
SELECT company_name, count(moment) AS n_articles, least(min(span) // 1000000, 2592000) AS interval_seconds,
       first(moment ORDER BY span, moment) FILTER (span IS NOT NULL) AS busiest_from,
       count(*) FILTER (is_hidden) AS n_never_shown
FROM (SELECT DISTINCT company_name FROM written_names) LEFT JOIN judged USING (company_name)
GROUP BY company_name
