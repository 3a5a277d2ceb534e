-- Totals that differ from quantity × unit price, against a 1 percent threshold.
WITH a AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_price IS NOT NULL
                                   AND CAST(quantity AS DOUBLE) * unit_price <> total_price) AS bad
           FROM silver_orders)
SELECT 'price_consistency' AS "check", 'total_price' AS "column", bad AS failed_count,
       coalesce(100.0 * bad / nullif(n, 0), 0.0) AS failed_pct,
       CASE WHEN coalesce(100.0 * bad / nullif(n, 0), 0.0) < 1 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(1 AS BIGINT) AS threshold
FROM a
