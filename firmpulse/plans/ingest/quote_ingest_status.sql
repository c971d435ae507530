-- uses: key_statuses
SELECT request_key, status, n_rows FROM key_statuses WHERE kind = 'quotes'
