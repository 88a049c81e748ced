-- Scores and segments within several populations: everyone, each store's customers, and the
-- customers known on two days. Edges are kept multiplied by 5, which makes them exact.
-- uses: clean_lines
WITH scoped AS (
    SELECT 'all' AS scope, 0 AS population, DATE '2024-04-01' AS as_of, * FROM clean_lines
    UNION ALL
    SELECT 'store', store_id, DATE '2024-04-01', * FROM clean_lines
    UNION ALL
    SELECT 'earlier', 0, DATE '2024-01-01', * FROM clean_lines WHERE order_date < '2024-01-01'
    UNION ALL
    SELECT 'later', 0, DATE '2024-04-01', * FROM clean_lines WHERE order_date < '2024-04-01'
), measured AS (
    SELECT scope, population, customer_id, min(as_of - order_date)::INT AS recency,
           count(DISTINCT order_id) AS frequency, sum(total_amount)::DECIMAL(20, 2) AS monetary,
           row_number() OVER (PARTITION BY scope, population ORDER BY frequency, customer_id)
               AS place
    FROM scoped
    GROUP BY scope, population, customer_id
), readings AS (
    SELECT scope, population, customer_id, unnest(['r', 'f', 'm']) AS measure,
           unnest([recency, place, (monetary * 100)::BIGINT]) AS reading
    FROM measured
), sorted AS (
    SELECT scope, population, measure, list(reading ORDER BY reading) AS s, count(*) AS n
    FROM readings
    GROUP BY ALL
), scales AS (
    SELECT scope, population, measure, s[1] AS low, s[n] AS high,
           [s[k * (n - 1) // 5 + 1] * (5 - k * (n - 1) % 5)
                + s[least(k * (n - 1) // 5 + 2, n)] * (k * (n - 1) % 5) FOR k IN range(6)] AS edges
    FROM sorted
), binned AS (
    SELECT scope, population, customer_id, measure,
           CASE WHEN list_unique(edges) = 6
                    THEN 1 + len([edge FOR edge IN edges[2:5] IF edge < 5 * reading])
                WHEN low = high THEN 3
                ELSE greatest(1, (5 * (reading - low) + high - low - 1) // (high - low))
                END::INT AS bin
    FROM readings
    JOIN scales USING (scope, population, measure)
), scores AS (
    SELECT scope, population, customer_id, 6 - max(bin) FILTER (measure = 'r') AS r,
           max(bin) FILTER (measure = 'f') AS f, max(bin) FILTER (measure = 'm') AS m
    FROM binned
    GROUP BY ALL
)
SELECT scope, population, customer_id, recency, frequency, monetary, r, f, m,
       CASE WHEN r <= 2 THEN if(f <= 2, 'Churn Risk', 'At Risk')
            WHEN f <= 2 THEN if(r = 3, 'Average', 'New Customers')
            ELSE if(r = 3 OR f = 3, 'Loyal Customers', 'Champions') END AS segment
FROM measured
JOIN scores USING (scope, population, customer_id)
