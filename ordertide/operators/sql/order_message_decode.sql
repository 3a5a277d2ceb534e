-- Distinct messages whose payload is a JSON object, fields taken only from values of the right JSON type.
WITH d AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, topic_partition, msg_offset) AS rn
                   FROM order_messages) WHERE rn = 1
), o AS (
    SELECT * FROM d WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), f AS (
    SELECT topic, topic_partition, msg_offset,
           CASE WHEN json_type(payload, '$."order_id"') = 'VARCHAR' THEN json_extract_string(payload, '$."order_id"') END AS order_id,
           CASE WHEN json_type(payload, '$."customer_id"') = 'VARCHAR' THEN json_extract_string(payload, '$."customer_id"') END AS customer_id,
           CASE WHEN json_type(payload, '$."product_id"') = 'VARCHAR' THEN json_extract_string(payload, '$."product_id"') END AS product_id,
           CASE WHEN json_type(payload, '$."product_name"') = 'VARCHAR' THEN json_extract_string(payload, '$."product_name"') END AS product_name,
           CASE WHEN json_type(payload, '$."quantity"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(payload, '$."quantity"') AS BIGINT) END AS quantity,
           CASE WHEN json_type(payload, '$."unit_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$."unit_price"') AS DOUBLE) END AS unit_price,
           CASE WHEN json_type(payload, '$."total_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$."total_price"') AS DOUBLE) END AS total_price,
           CASE WHEN json_type(payload, '$."region"') = 'VARCHAR' THEN json_extract_string(payload, '$."region"') END AS region,
           CASE WHEN json_type(payload, '$."order_timestamp"') = 'VARCHAR' THEN json_extract_string(payload, '$."order_timestamp"') END AS ts_text,
           broker_time AT TIME ZONE 'UTC' AS ingestion_timestamp
    FROM o
)
SELECT topic, topic_partition, msg_offset, order_id, customer_id, product_id, product_name, quantity,
       unit_price, total_price, region, order_ts AS order_timestamp, CAST(order_ts AS DATE) AS event_date,
       ingestion_timestamp
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                THEN try_cast(CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   THEN ts_text || 'T00:00:00Z'
                                   WHEN regexp_matches(ts_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts_text
                                   ELSE ts_text || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
           END AS order_ts
    FROM f)
