-- uses: customer_segments
SELECT (row_number() OVER (ORDER BY monetary DESC, customer_id))::INT AS position,
       customer_id, customer_name, monetary
FROM customer_segments
QUALIFY position <= 7
