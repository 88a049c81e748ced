-- DuckDB lowers one letter at a time, so this differs for a dotted capital I or a final sigma.
WITH RECURSIVE forms AS (
    SELECT customer_id, city, state, replace(lower(customer_name), ' ', '') AS form
    FROM dim_customers
    WHERE form <> '' AND city <> '' AND state <> ''
), shortened AS (
    SELECT *, form[:place - 1] || form[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(form))) AS place FROM forms)
), one_way (one, two) AS (
    SELECT a.customer_id, b.customer_id
    FROM shortened AS a
    JOIN shortened AS b USING (city, state, place, rest)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM shortened AS a
    JOIN forms AS b ON a.city = b.city AND a.state = b.state AND a.rest = b.form
), reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM dim_customers
    UNION
    SELECT customer_id, two
    FROM reach
    JOIN (FROM one_way UNION SELECT two, one FROM one_way) ON other = one
)
SELECT customer_id, min(other) AS master_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reach
GROUP BY customer_id
