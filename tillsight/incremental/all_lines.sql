-- The stored order lines together with those of the till feed that load.
-- uses: sales_feed_load
SELECT * FROM fact_sales
UNION ALL BY NAME
SELECT * EXCLUDE (status) FROM sales_feed_load WHERE status = 'loaded'
