-- In each channel, the pairs that repeat customers buy but keep out of the same order.
WITH channels AS (
    SELECT 'store' AS channel, * FROM fact_sales
    UNION ALL
    SELECT 'delivery', * FROM delivery_sales
), held AS (
    SELECT DISTINCT channel, customer_id, order_id, product_name,
           count(DISTINCT order_id) OVER (PARTITION BY channel, customer_id) AS n
    FROM channels
    JOIN dim_customers USING (customer_id)
    JOIN dim_products USING (product_id)
    JOIN dim_store USING (store_id)
    WHERE total_amount > 0 AND quantity > 0 AND COLUMNS(* EXCLUDE (signup_date, price)) IS NOT NULL
    QUALIFY n > 1
), habits AS (
    SELECT channel, customer_id, n, product_name, count(*) AS k FROM held GROUP BY ALL
), expected AS (
    SELECT channel, a.product_name, b.product_name AS substitute, count(*) AS customers,
           round(sum(a.k * b.k / n), 9) AS expected_orders,
           sum(a.k * b.k / n * (n - a.k) * (n - b.k) / n / (n - 1)) AS variance
    FROM habits AS a
    JOIN habits AS b USING (channel, customer_id, n)
    GROUP BY ALL
    HAVING customers >= 3 AND expected_orders >= 5 AND variance > 0
), observed AS (
    SELECT channel, a.product_name, b.product_name AS substitute, count(*) AS shared
    FROM held AS a
    JOIN held AS b USING (channel, customer_id, order_id)
    GROUP BY ALL
)
SELECT channel, product_name, substitute, customers, expected_orders,
       coalesce(shared, 0) AS observed_orders, observed_orders / expected_orders AS lift,
       round((expected_orders - observed_orders) / sqrt(variance), 3) AS z_score
FROM expected
LEFT JOIN observed USING (channel, product_name, substitute)
WHERE lift <= 0.5 AND z_score >= 3
