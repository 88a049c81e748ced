-- uses: product_pairs
SELECT product_name AS product_a, companion AS product_b, basket_count
FROM product_pairs
WHERE product_name < companion AND basket_count >= 5
