-- uses: product_revenue_ranks
SELECT * FROM product_revenue_ranks WHERE rank_in_category = 1
