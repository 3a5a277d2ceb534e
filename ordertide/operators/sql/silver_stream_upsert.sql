-- Silver over all decoded messages at once: defaults, latest version per order id, repaired totals.
WITH filled AS (
    SELECT coalesce(order_id, 'UNKNOWN') AS order_id, coalesce(customer_id, 'UNKNOWN') AS customer_id,
           coalesce(product_id, 'UNKNOWN') AS product_id, coalesce(product_name, 'Unknown Product') AS product_name,
           coalesce(quantity, 0) AS quantity, coalesce(unit_price, 0.0) AS unit_price,
           coalesce(total_price, 0.0) AS total_price, coalesce(region, 'Unknown Region') AS region,
           order_timestamp, event_date, ingestion_timestamp
    FROM order_message_decode
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingestion_timestamp DESC NULLS LAST, order_timestamp DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, product_name DESC NULLS LAST,
                 quantity DESC NULLS LAST, unit_price DESC NULLS LAST, total_price DESC NULLS LAST,
                 region DESC NULLS LAST, event_date DESC NULLS LAST) AS rn
    FROM filled
)
SELECT order_id, customer_id, product_id, product_name, CAST(quantity AS BIGINT) AS quantity, unit_price,
       CASE WHEN CAST(quantity AS DOUBLE) * unit_price = total_price THEN total_price
            ELSE CAST(quantity AS DOUBLE) * unit_price END AS total_price,
       region, order_timestamp, event_date, ingestion_timestamp
FROM ranked WHERE rn = 1
