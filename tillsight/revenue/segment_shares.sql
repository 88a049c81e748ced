-- uses: segment_revenue
SELECT segment, customers, customer_pct FROM segment_revenue
