-- uses: spend_by_name
SELECT *, rank() OVER by_spend AS spend_rank, dense_rank() OVER by_spend AS spend_dense_rank,
       rank() OVER (ORDER BY total_orders DESC) AS frequency_rank
FROM spend_by_name
WINDOW by_spend AS (ORDER BY total_spent DESC NULLS LAST)
