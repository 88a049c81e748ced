-- uses: clean_lines
SELECT DISTINCT customer_id, customer_name, city, state FROM clean_lines
