-- uses: threshold_segments
SELECT customer_id, recency, frequency, monetary, segment FROM threshold_segments
