-- uses: threshold_segments, customer_segments
WITH pairs AS (
    SELECT fixed.segment AS threshold_segment,
           coalesce(scored.segment, 'Unscored') AS score_segment, count(*) AS customers
    FROM threshold_segments AS fixed
    LEFT JOIN customer_segments AS scored USING (customer_id)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY threshold_segment) AS share FROM pairs
