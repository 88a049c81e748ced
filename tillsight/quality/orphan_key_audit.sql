WITH children (child_column, id) AS (
    SELECT 'customer_id', customer_id FROM fact_sales
    UNION ALL SELECT 'product_id', product_id FROM fact_sales
    UNION ALL SELECT 'store_id', store_id FROM fact_sales
    UNION ALL SELECT 'category_id', category_id FROM dim_products
    UNION ALL SELECT 'order_id', order_id FROM order_returns
), parents (child_column, id) AS (
    SELECT 'customer_id', customer_id FROM dim_customers
    UNION SELECT 'product_id', product_id FROM dim_products
    UNION SELECT 'store_id', store_id FROM dim_store
    UNION SELECT 'category_id', category_id FROM dim_category
    UNION SELECT 'order_id', order_id FROM fact_sales
), orphans AS (
    SELECT * FROM children ANTI JOIN parents USING (child_column, id)
), unused AS (
    SELECT * FROM parents ANTI JOIN children USING (child_column, id)
)
SELECT child_table, link AS child_column,
       (SELECT count(*) FROM children WHERE child_column = link) AS child_rows,
       (SELECT count(*) - count(id) FROM children WHERE child_column = link) AS null_rows,
       (SELECT count(id) FROM orphans WHERE child_column = link) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM orphans WHERE child_column = link) AS orphan_keys,
       (SELECT count(id) FROM unused WHERE child_column = link) AS unused_parent_keys
FROM (VALUES ('fact_sales', 'customer_id'), ('fact_sales', 'product_id'),
             ('fact_sales', 'store_id'), ('dim_products', 'category_id'),
             ('order_returns', 'order_id')) AS links (child_table, link)
