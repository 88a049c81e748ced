-- uses: clean_lines
WITH RECURSIVE adoptions AS (
    SELECT customer_id, category_id, min(order_date) AS day,
           count(DISTINCT customer_id) OVER () AS everyone
    FROM clean_lines
    GROUP BY customer_id, category_id
), followers (customer_id, path, latest, customers, support) AS (
    SELECT customer_id, [category_id], day, 0::BIGINT, 0::DOUBLE FROM adoptions
    UNION ALL
    SELECT customer_id, list_append(path, category_id), day,
           count(*) OVER (PARTITION BY path, category_id) AS following, following / everyone
    FROM followers
    JOIN adoptions USING (customer_id)
    WHERE day > latest
    QUALIFY following >= 10 AND following * 100 >= everyone
)
SELECT DISTINCT path, len(path)::INT AS path_length, customers, support
FROM followers
WHERE len(path) > 1
