-- uses: customer_segments
SELECT rfm_total, count(*) AS customers FROM customer_segments GROUP BY rfm_total
