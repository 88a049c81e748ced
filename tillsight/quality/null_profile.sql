-- uses: enriched_sales
SELECT column_name, null_count, (SELECT count(*) FROM enriched_sales) AS row_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM enriched_sales)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
