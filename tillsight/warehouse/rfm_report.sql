-- uses: threshold_segments
SELECT * EXCLUDE (customer_id) FROM threshold_segments
