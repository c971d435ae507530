-- uses: key_statuses
SELECT request_key, status, n_rows, n_rows >= 100 AS page_full FROM key_statuses WHERE kind = 'news'
