-- uses: response_contents
SELECT kind, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_responses,
       count(*) FILTER (NOT is_object) AS n_failed, count(*) FILTER (is_object AND content IS NULL) AS n_refused,
       n_responses >= 5 AND (n_failed + n_refused) * 4 > n_responses AS is_outage
FROM response_contents
GROUP BY kind, hour_start
