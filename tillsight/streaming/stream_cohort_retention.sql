-- uses: cohort_counts
SELECT cohort_month, months_since_join, num_customers, num_customers / cohort_size AS retention
FROM cohort_counts
