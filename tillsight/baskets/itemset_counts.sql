-- The product sets that are frequent by the usual threshold or by the long-tail one.
-- uses: basket_items
WITH RECURSIVE occurrences (order_id, items, basket_count, baskets) AS (
    SELECT DISTINCT order_id, []::VARCHAR[], baskets, baskets FROM basket_items
    UNION ALL
    SELECT order_id, list_append(items, product_name),
           count(*) OVER (PARTITION BY items, product_name) AS together, basket_items.baskets
    FROM occurrences
    JOIN basket_items USING (order_id)
    WHERE len(items) = 0 OR product_name > items[-1]
    QUALIFY together * 5 >= basket_items.baskets
        OR together * 500 >= basket_items.baskets AND together >= 10
)
SELECT DISTINCT items, basket_count, baskets FROM occurrences WHERE len(items) > 0
