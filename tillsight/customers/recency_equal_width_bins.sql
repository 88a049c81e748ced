-- uses: rfm_metrics
WITH ranged AS (
    SELECT *, min(recency) OVER () AS low, max(recency) OVER () - min(recency) OVER () AS width
    FROM rfm_metrics
)
SELECT customer_id, recency,
       if(width = 0, 3, greatest(1, (5 * (recency - low) + width - 1) // width))::INT AS bin
FROM ranged
