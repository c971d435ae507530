-- uses: shared_days
SELECT symbol, count(*) AS n_days, count(*) FILTER (is_changed) AS n_changed, factor,
       CASE WHEN factor IS NOT NULL
           THEN count(*) FILTER (at_seam AND is_changed AND abs(ratio / factor - 1) <= 0.001) >= 3
       END AS needs_full_reload
FROM shared_days
GROUP BY symbol, factor
