-- Silver orders from the rows of both feeds at once: defaults, latest version per order id, repaired totals.
WITH both_feeds AS (
    SELECT order_id, customer_id, product_id, product_name, quantity, unit_price, total_price, region,
           order_timestamp, event_date, ingestion_timestamp FROM order_message_decode
    UNION ALL
    SELECT order_id, customer_id, product_id, product_name, quantity, unit_price, total_price, region,
           order_timestamp, event_date, ingestion_timestamp FROM bronze_orders
), filled AS (
    SELECT coalesce(order_id, 'UNKNOWN') AS order_id, coalesce(customer_id, 'UNKNOWN') AS customer_id,
           coalesce(product_id, 'UNKNOWN') AS product_id, coalesce(product_name, 'Unknown Product') AS product_name,
           coalesce(quantity, 0) AS quantity, coalesce(unit_price, 0.0) AS unit_price,
           coalesce(total_price, 0.0) AS total_price, coalesce(region, 'Unknown Region') AS region,
           order_timestamp, event_date, ingestion_timestamp
    FROM both_feeds
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingestion_timestamp DESC NULLS LAST, order_timestamp DESC NULLS LAST, customer_id DESC, product_id DESC,
                 product_name DESC, quantity DESC, unit_price DESC, total_price DESC, region DESC) AS rn
    FROM filled
)
SELECT order_id, customer_id, product_id, product_name, CAST(quantity AS BIGINT) AS quantity, unit_price,
       CAST(quantity AS DOUBLE) * unit_price AS total_price, region, order_timestamp, event_date, ingestion_timestamp
FROM ranked WHERE rn = 1
