-- Match statistics of the enrichment as four metric rows.
WITH m AS (SELECT count(*) AS total, count(*) FILTER (WHERE customer_name <> 'Unknown') AS matched,
                  count(*) FILTER (WHERE customer_name = 'Unknown') AS unmatched
           FROM customer_enrichment)
SELECT 'total_orders' AS metric_name, CAST(total AS DOUBLE) AS metric_value FROM m
UNION ALL SELECT 'matched_customers', CAST(matched AS DOUBLE) FROM m
UNION ALL SELECT 'unmatched_customers', CAST(unmatched AS DOUBLE) FROM m
UNION ALL SELECT 'match_rate', coalesce(100.0 * matched / nullif(total, 0), 0.0) FROM m
