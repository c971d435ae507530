-- uses: joint_counts
SELECT company_a, company_b, n_both, n_both / n_either AS overlap, last_date
FROM joint_counts
WHERE company_a < company_b AND n_both >= 2
