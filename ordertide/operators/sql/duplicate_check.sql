-- Order ids occurring more than once, against a 1 percent threshold.
WITH k AS (SELECT order_id, count(*) AS c FROM silver_orders GROUP BY order_id),
     a AS (SELECT coalesce(sum(c), 0) AS n, count(*) FILTER (WHERE c > 1) AS dup FROM k)
SELECT 'duplicate_orders' AS "check", 'order_id' AS "column", dup AS failed_count,
       coalesce(100.0 * dup / nullif(n, 0), 0.0) AS failed_pct,
       CASE WHEN coalesce(100.0 * dup / nullif(n, 0), 0.0) < 1 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(1 AS BIGINT) AS threshold
FROM a
