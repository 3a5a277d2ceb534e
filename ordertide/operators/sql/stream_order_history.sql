-- Every decoded message as a version of its order: defaults, repaired total and the total as received.
SELECT topic, topic_partition, msg_offset, coalesce(order_id, 'UNKNOWN') AS order_id, coalesce(customer_id, 'UNKNOWN') AS customer_id,
       coalesce(product_id, 'UNKNOWN') AS product_id, coalesce(product_name, 'Unknown Product') AS product_name,
       coalesce(quantity, 0) AS quantity, coalesce(unit_price, 0.0) AS unit_price,
       CAST(coalesce(quantity, 0) AS DOUBLE) * coalesce(unit_price, 0.0) AS total_price, coalesce(region, 'Unknown Region') AS region,
       order_timestamp, event_date, ingestion_timestamp, coalesce(total_price, 0.0) AS received_total
FROM order_message_decode
