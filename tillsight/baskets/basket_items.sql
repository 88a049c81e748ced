-- Each order's distinct products, with the number of baskets that hold each and of all baskets.
-- uses: clean_lines
SELECT *, count(*) OVER (PARTITION BY product_name) AS holders,
       count(DISTINCT order_id) OVER () AS baskets
FROM (SELECT DISTINCT order_id, product_name FROM clean_lines)
