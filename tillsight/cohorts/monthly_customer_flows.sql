-- uses: clean_lines
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM clean_lines
), carried AS (
    SELECT customer_id, month + INTERVAL 1 MONTH AS month FROM active
), marked AS (
    SELECT month, month = min(month) OVER (PARTITION BY customer_id) AS is_new,
           carried.customer_id IS NOT NULL AS is_retained
    FROM active
    LEFT JOIN carried USING (customer_id, month)
), lost AS (
    SELECT month, count(*) AS customers FROM (FROM carried EXCEPT FROM active) GROUP BY month
)
SELECT strftime(month, '%Y-%m') AS order_month, count(*) AS active_customers,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (is_retained) AS retained_customers,
       count(*) FILTER (NOT is_new AND NOT is_retained) AS reactivated_customers,
       coalesce(lost.customers, 0) AS lost_customers
FROM marked
LEFT JOIN lost USING (month)
GROUP BY ALL
