-- uses: enriched_sales
SELECT * FROM enriched_sales ORDER BY ALL NULLS FIRST LIMIT 5
