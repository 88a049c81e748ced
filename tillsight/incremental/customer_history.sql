-- uses: sales_feed_load
WITH states AS (
    SELECT * EXCLUDE (change_id)
    FROM customer_feed
    WHERE customer_id IS NOT NULL
      AND (length(customer_name) > 100 OR length(city) > 50 OR length(state) > 50) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL BY NAME
    SELECT * FROM dim_customers
), altered AS (
    SELECT *, {'name': customer_name, 'city': city, 'state': state, 'since': signup_date} AS account
    FROM states
    QUALIFY account IS DISTINCT FROM
        lag(account) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
), versions AS (
    SELECT customer_id, (row_number() OVER by_time)::INT AS version, customer_name, city, state,
           signup_date, changed_at AS valid_from, lead(changed_at) OVER by_time AS valid_to
    FROM altered
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
), sent AS (
    SELECT customer_id, sent_at, total_amount
    FROM sales_feed_load
    JOIN (SELECT DISTINCT feed_id, sent_at FROM sales_feed) USING (feed_id)
    WHERE status = 'loaded'
)
SELECT versions.*, count(sent_at) AS line_count,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM versions
LEFT JOIN sent ON sent.customer_id = versions.customer_id
    AND (sent_at < valid_from OR sent_at >= valid_to) IS NOT TRUE
GROUP BY ALL
