-- uses: customer_segments
SELECT segment, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS customer_pct,
       sum(monetary)::DECIMAL(20, 2) AS revenue,
       100 * sum(monetary)::DOUBLE / sum(sum(monetary)) OVER () AS revenue_pct,
       (rank() OVER (ORDER BY sum(monetary) DESC))::INT AS revenue_rank
FROM customer_segments
GROUP BY segment
