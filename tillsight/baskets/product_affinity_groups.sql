-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT product_name AS one, companion AS two
    FROM product_pairs
    WHERE basket_count >= 3 AND basket_count * 20 >= holders + companion_holders - basket_count
), reach (product_name, other) AS (
    SELECT product_name, product_name FROM basket_items
    UNION
    SELECT product_name, two FROM reach JOIN links ON other = one
)
SELECT product_name, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = product_name) AS link_count
FROM reach
GROUP BY product_name
