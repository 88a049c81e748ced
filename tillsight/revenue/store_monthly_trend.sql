-- uses: clean_lines
WITH months AS (
    SELECT store_id, store_city, date_trunc('month', order_date) AS month,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM clean_lines
    GROUP BY ALL
)
SELECT this.store_id, strftime(this.month, '%Y-%m') AS order_month, this.store_city, this.revenue,
       month_ago.revenue AS previous_month_revenue, year_ago.revenue AS previous_year_revenue,
       this.revenue::DOUBLE / month_ago.revenue AS month_ratio,
       (rank() OVER (PARTITION BY this.month ORDER BY this.revenue DESC))::INT AS rank_in_month
FROM months AS this
LEFT JOIN months AS month_ago
  ON month_ago.store_id = this.store_id AND month_ago.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
  ON year_ago.store_id = this.store_id AND year_ago.month = this.month - INTERVAL 1 YEAR
