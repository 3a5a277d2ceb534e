-- Bronze rows of the landed records: fields as given, strict ISO order time (UTC), landing time.
SELECT order_id, customer_id, product_id, product_name, quantity, unit_price, total_price, region,
       order_ts AS order_timestamp, CAST(order_ts AS DATE) AS event_date, ingestion_timestamp
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(order_timestamp,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                THEN try_cast(CASE WHEN regexp_full_match(order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   THEN order_timestamp || 'T00:00:00Z'
                                   WHEN regexp_matches(order_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                   THEN order_timestamp
                                   ELSE order_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
           END AS order_ts,
           landed_at AT TIME ZONE 'UTC' AS ingestion_timestamp
    FROM order_landing)
