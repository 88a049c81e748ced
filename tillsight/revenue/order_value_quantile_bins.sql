-- Edges are kept multiplied by 5, which makes them exact.
-- uses: clean_lines
WITH orders AS (
    SELECT order_id, sum(total_amount)::DECIMAL(20, 2) AS order_value FROM clean_lines GROUP BY ALL
), scale AS (
    SELECT [s[k * (n - 1) // 5 + 1] * (5 - k * (n - 1) % 5)
                + s[least(k * (n - 1) // 5 + 2, n)] * (k * (n - 1) % 5) FOR k IN range(6)] AS edges
    FROM (SELECT list(order_value ORDER BY order_value) AS s, count(*) AS n FROM orders)
), binned AS (
    SELECT *, 1 + len([edge FOR edge IN edges[2:5] IF edge < 5 * order_value])::INT AS bin
    FROM orders, scale
)
SELECT order_id, order_value, bin, edges[bin]::DOUBLE / 5 AS lower_edge,
       edges[bin + 1]::DOUBLE / 5 AS upper_edge
FROM binned
