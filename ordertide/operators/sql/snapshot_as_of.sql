-- The latest snapshot of the history: per order id the row of its largest version.
SELECT order_id, customer_id, product_id, product_name, quantity, unit_price, total_price, region,
       order_timestamp, event_date, ingestion_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _version DESC) AS rn FROM order_history_append)
WHERE rn = 1
