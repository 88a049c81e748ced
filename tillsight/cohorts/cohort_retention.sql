-- uses: cohort_counts
SELECT cohort_month, months_since_join,
       round_even(num_customers / cohort_size * 1000, 0) / 10 AS retention_pct
FROM cohort_counts
