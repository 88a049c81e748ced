-- uses: product_pairs
SELECT product_name, companion, (row_number() OVER best)::INT AS position, basket_count,
       basket_count / holders AS confidence, confidence / (companion_holders / baskets) AS lift
FROM product_pairs
WHERE basket_count >= 5 AND basket_count * baskets >= holders * companion_holders
WINDOW best AS (PARTITION BY product_name
                ORDER BY basket_count / companion_holders DESC, basket_count DESC, companion)
QUALIFY position <= 5
