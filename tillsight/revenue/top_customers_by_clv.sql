-- uses: customer_segments
SELECT (row_number() OVER (ORDER BY clv_projected DESC, customer_id))::INT AS position,
       customer_id, customer_name, clv_projected
FROM customer_segments
QUALIFY position <= 7
