WITH trimmed AS (
    SELECT DISTINCT feed_id, order_id, customer_id, product_id, store_id,
           nullif(trim(order_date, ' '), '') AS date_text,
           nullif(trim(quantity, ' '), '') AS quantity_text,
           nullif(trim(total_amount, ' '), '') AS amount_text
    FROM sales_feed
), converted AS (
    SELECT *,
           CASE WHEN date_text SIMILAR TO '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}'
                THEN try_cast(date_text AS DATE) END AS day,
           CASE WHEN quantity_text SIMILAR TO '[+-]?[0-9]+'
                THEN try_cast(quantity_text AS INT) END AS units,
           CASE WHEN amount_text SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
                THEN try_cast(try_cast(amount_text AS DECIMAL(38, 2)) AS DECIMAL(10, 2))
                END AS amount,
           CASE WHEN order_id IS NULL THEN 'missing_order_id'
                WHEN date_text IS NOT NULL AND day IS NULL THEN 'bad_date'
                WHEN quantity_text IS NOT NULL AND units IS NULL THEN 'bad_quantity'
                WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
                ELSE 'loaded' END AS status
    FROM trimmed
)
SELECT feed_id, status, order_id, customer_id, product_id, store_id,
       if(status = 'loaded', day, NULL) AS order_date,
       if(status = 'loaded', units, NULL) AS quantity,
       if(status = 'loaded', amount, NULL) AS total_amount
FROM converted
