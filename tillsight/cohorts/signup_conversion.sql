-- uses: customer_cohorts
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS customers,
       count(delay) AS buyers, count(*) FILTER (delay < 0) AS bought_before_signup,
       count(*) FILTER (delay BETWEEN 0 AND 30) AS within_30_days,
       median(delay) FILTER (delay >= 0) AS median_delay
FROM (SELECT signup_date, first_purchase_date - signup_date AS delay
      FROM dim_customers
      LEFT JOIN customer_cohorts USING (customer_id))
WHERE signup_date IS NOT NULL
GROUP BY ALL
