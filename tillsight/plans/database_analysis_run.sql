-- uses: enriched_sales, analysis_run
SELECT 'database_extract' AS job, count(total_amount) AS value_count,
       coalesce(sum(total_amount), 0)::DOUBLE AS value_total
FROM enriched_sales
UNION ALL
SELECT * FROM analysis_run
