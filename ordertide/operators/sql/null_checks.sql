-- Null-rate check per silver column against a 5 percent threshold.
WITH a AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE order_id IS NULL) AS c0, count(*) FILTER (WHERE customer_id IS NULL) AS c1,
           count(*) FILTER (WHERE product_id IS NULL) AS c2, count(*) FILTER (WHERE product_name IS NULL) AS c3,
           count(*) FILTER (WHERE quantity IS NULL) AS c4, count(*) FILTER (WHERE unit_price IS NULL) AS c5,
           count(*) FILTER (WHERE total_price IS NULL) AS c6, count(*) FILTER (WHERE region IS NULL) AS c7,
           count(*) FILTER (WHERE order_timestamp IS NULL) AS c8, count(*) FILTER (WHERE event_date IS NULL) AS c9,
           count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS c10
    FROM silver_orders
), u AS (
    SELECT 'order_id' AS col, c0 AS f, n FROM a UNION ALL SELECT 'customer_id', c1, n FROM a
    UNION ALL SELECT 'product_id', c2, n FROM a UNION ALL SELECT 'product_name', c3, n FROM a
    UNION ALL SELECT 'quantity', c4, n FROM a UNION ALL SELECT 'unit_price', c5, n FROM a
    UNION ALL SELECT 'total_price', c6, n FROM a UNION ALL SELECT 'region', c7, n FROM a
    UNION ALL SELECT 'order_timestamp', c8, n FROM a UNION ALL SELECT 'event_date', c9, n FROM a
    UNION ALL SELECT 'ingestion_timestamp', c10, n FROM a
)
SELECT 'null_check_' || col AS "check", col AS "column", f AS failed_count,
       coalesce(100.0 * f / nullif(n, 0), 0.0) AS failed_pct,
       CASE WHEN coalesce(100.0 * f / nullif(n, 0), 0.0) < 5 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(5 AS BIGINT) AS threshold
FROM u
