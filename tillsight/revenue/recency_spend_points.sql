-- uses: customer_segments
SELECT customer_id, segment, recency, monetary FROM customer_segments
