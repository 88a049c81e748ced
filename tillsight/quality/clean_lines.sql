-- The joined lines that pass cleaning, with all their ids.
-- uses: joined_lines
SELECT *
FROM joined_lines
WHERE total_amount > 0 AND quantity > 0 AND COLUMNS(*) IS NOT NULL
