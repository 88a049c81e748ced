-- uses: clean_lines
WITH histories AS (
    SELECT list_sort(list(DISTINCT order_date)) AS dates
    FROM clean_lines
    WHERE order_date < '2024-04-01'
    GROUP BY customer_id
), waits AS (
    SELECT (coalesce(dates[2], DATE '2024-03-31') - dates[1])::INT AS days,
           (sum(count(*)) OVER (ORDER BY days DESC))::BIGINT AS at_risk,
           count(dates[2]) AS repeated, count(*) - count(dates[2]) AS censored
    FROM histories
    GROUP BY days
)
SELECT *, product(1 - repeated / at_risk) OVER (ORDER BY days) AS not_yet_repeated FROM waits
