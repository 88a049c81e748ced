-- uses: product_revenue
SELECT *, (rank() OVER league)::INT AS rank_in_category
FROM product_revenue
WINDOW league AS (PARTITION BY category_id ORDER BY total_revenue DESC NULLS LAST)
