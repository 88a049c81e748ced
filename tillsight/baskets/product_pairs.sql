-- The baskets that hold both of two products, for either order of the two.
-- uses: basket_items
SELECT a.product_name, b.product_name AS companion, count(*) AS basket_count,
       a.holders, b.holders AS companion_holders, a.baskets
FROM basket_items AS a
JOIN basket_items AS b ON a.order_id = b.order_id AND a.product_name <> b.product_name
GROUP BY ALL
