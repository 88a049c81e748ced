-- uses: cohort_offsets
SELECT cohort_month, months_since_join, count(DISTINCT customer_id) AS num_customers, cohort_size
FROM cohort_offsets
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM customer_cohorts GROUP BY ALL)
    USING (cohort_month)
GROUP BY ALL
