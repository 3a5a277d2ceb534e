-- Regions outside the six valid names, against a 5 percent threshold.
WITH a AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE region IS NOT NULL AND region NOT IN
                      ('North America', 'Europe', 'Asia Pacific', 'Latin America', 'Middle East', 'Africa')) AS bad
           FROM silver_orders)
SELECT 'valid_region' AS "check", 'region' AS "column", bad AS failed_count,
       coalesce(100.0 * bad / nullif(n, 0), 0.0) AS failed_pct,
       CASE WHEN coalesce(100.0 * bad / nullif(n, 0), 0.0) < 5 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(5 AS BIGINT) AS threshold
FROM a
