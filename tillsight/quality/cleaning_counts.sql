-- uses: joined_lines, clean_lines
SELECT (SELECT count(*) FROM fact_sales) AS fact_rows,
       count(*) AS joined_rows,
       count(*) FILTER (total_amount > 0) AS positive_amount_rows,
       count(*) FILTER (total_amount > 0 AND quantity > 0) AS positive_quantity_rows,
       (SELECT count(*) FROM clean_lines) AS clean_rows,
       11 AS column_count
FROM joined_lines
