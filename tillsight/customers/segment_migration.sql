-- uses: population_scores
WITH quarter AS (
    SELECT customer_id, sum(total_amount) AS spent
    FROM clean_lines
    WHERE order_date BETWEEN '2024-01-01' AND '2024-03-31'
    GROUP BY customer_id
)
SELECT coalesce(earlier.segment, 'Not yet a customer') AS from_segment,
       later.segment AS to_segment, count(*) AS customers,
       coalesce(sum(spent), 0)::DECIMAL(20, 2) AS quarter_revenue
FROM (FROM population_scores WHERE scope = 'later') AS later
LEFT JOIN (FROM population_scores WHERE scope = 'earlier') AS earlier USING (customer_id)
LEFT JOIN quarter USING (customer_id)
GROUP BY ALL
