-- History of silver: each UTC landing day is one batch, cleaned and deduplicated on its own,
-- numbered in day order and committed at the batch's latest landing time.
WITH bronze AS (
    SELECT order_id, customer_id, product_id, product_name, quantity, unit_price, total_price, region,
           CASE WHEN regexp_full_match(order_timestamp,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                THEN try_cast(CASE WHEN regexp_full_match(order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   THEN order_timestamp || 'T00:00:00Z'
                                   WHEN regexp_matches(order_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                   THEN order_timestamp
                                   ELSE order_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
           END AS order_ts,
           landed_at AT TIME ZONE 'UTC' AS ingestion_timestamp
    FROM order_landing
), filled AS (
    SELECT coalesce(order_id, 'UNKNOWN') AS order_id, coalesce(customer_id, 'UNKNOWN') AS customer_id,
           coalesce(product_id, 'UNKNOWN') AS product_id, coalesce(product_name, 'Unknown Product') AS product_name,
           coalesce(quantity, 0) AS quantity, coalesce(unit_price, 0.0) AS unit_price,
           coalesce(total_price, 0.0) AS total_price, coalesce(region, 'Unknown Region') AS region,
           order_ts AS order_timestamp, CAST(order_ts AS DATE) AS event_date, ingestion_timestamp,
           CAST(ingestion_timestamp AS DATE) AS batch
    FROM bronze
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY batch, order_id
        ORDER BY ingestion_timestamp DESC NULLS LAST, order_timestamp DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, product_name DESC NULLS LAST,
                 quantity DESC NULLS LAST, unit_price DESC NULLS LAST, total_price DESC NULLS LAST,
                 region DESC NULLS LAST, event_date DESC NULLS LAST) AS rn
    FROM filled
), commits AS (
    SELECT batch, max(ingestion_timestamp) AS _committed_at,
           CAST(row_number() OVER (ORDER BY batch) AS BIGINT) AS _version
    FROM filled GROUP BY batch
)
SELECT r.order_id, r.customer_id, r.product_id, r.product_name, CAST(r.quantity AS BIGINT) AS quantity, r.unit_price,
       CASE WHEN CAST(r.quantity AS DOUBLE) * r.unit_price = r.total_price THEN r.total_price
            ELSE CAST(r.quantity AS DOUBLE) * r.unit_price END AS total_price,
       r.region, r.order_timestamp, r.event_date, r.ingestion_timestamp, c._version, c._committed_at
FROM ranked r JOIN commits c USING (batch) WHERE r.rn = 1
