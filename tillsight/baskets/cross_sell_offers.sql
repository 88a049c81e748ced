-- uses: long_tail_basket_rules
WITH suggested AS (
    SELECT customer_id, consequents[1] AS product_name, max(confidence) AS confidence,
           count(*) AS rule_count
    FROM (SELECT customer_id, list(DISTINCT product_name) AS owned FROM clean_lines GROUP BY ALL)
    JOIN (FROM long_tail_basket_rules WHERE len(consequents) = 1)
      ON list_has_all(owned, antecedents) AND NOT list_contains(owned, consequents[1])
    GROUP BY ALL
)
SELECT customer_id, product_name, (row_number() OVER best)::INT AS position, confidence, rule_count
FROM suggested
WINDOW best AS (PARTITION BY customer_id ORDER BY confidence DESC, product_name)
QUALIFY position <= 3
