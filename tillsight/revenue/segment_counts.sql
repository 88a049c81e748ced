-- uses: customer_segments
SELECT segment, count(*) AS customers FROM customer_segments GROUP BY segment
