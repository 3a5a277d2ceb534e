-- The fourteen quality checks on the records of each landing day.
WITH b AS (SELECT *, CAST(ingestion_timestamp AS DATE) AS d FROM bronze_orders),
repeats AS (
    SELECT d, count(*) AS k FROM (SELECT d, order_id FROM b WHERE order_id IS NOT NULL GROUP BY d, order_id HAVING count(*) > 1) GROUP BY d
), checks AS (
    SELECT d, 'null_check_' || name AS name, 100.0 * count(*) FILTER (WHERE missing) / count(*) < 5 AS passed
    FROM (SELECT d, unnest(['order_id', 'customer_id', 'product_id', 'product_name', 'quantity', 'unit_price', 'total_price',
                            'region', 'order_timestamp', 'event_date', 'ingestion_timestamp']) AS name,
                 unnest([order_id IS NULL, customer_id IS NULL, product_id IS NULL, product_name IS NULL, quantity IS NULL,
                         unit_price IS NULL, total_price IS NULL, region IS NULL, order_timestamp IS NULL, event_date IS NULL,
                         ingestion_timestamp IS NULL]) AS missing FROM b) GROUP BY d, name
    UNION ALL
    SELECT d, 'price_consistency', 100.0 * count(*) FILTER (WHERE CAST(quantity AS DOUBLE) * unit_price <> total_price) / count(*) < 1
    FROM b GROUP BY d
    UNION ALL
    SELECT d, 'valid_region', 100.0 * count(*) FILTER (WHERE region NOT IN
        ('North America', 'Europe', 'Asia Pacific', 'Latin America', 'Middle East', 'Africa')) / count(*) < 5 FROM b GROUP BY d
    UNION ALL
    SELECT b.d, 'duplicate_orders', 100.0 * coalesce(any_value(r.k), 0) / count(*) < 1
    FROM b LEFT JOIN repeats r ON r.d IS NOT DISTINCT FROM b.d GROUP BY b.d
)
SELECT c.d AS landing_date, n.n AS record_count, 100.0 * count(*) FILTER (WHERE passed) / 14 AS dq_score,
       coalesce(list(name ORDER BY name) FILTER (WHERE NOT passed), []) AS failed_checks,
       100.0 * count(*) FILTER (WHERE passed) / 14 < 95 AS low_score
FROM checks c JOIN (SELECT d, count(*) AS n FROM b GROUP BY d) n ON n.d IS NOT DISTINCT FROM c.d GROUP BY c.d, n.n
