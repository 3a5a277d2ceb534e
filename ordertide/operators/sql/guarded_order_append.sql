-- Per landing-day batch: rows, violations of each rule and whether the batch is accepted.
SELECT CAST(ingestion_timestamp AS DATE) AS batch_date, count(*) AS row_count,
       count(*) FILTER (WHERE NOT coalesce(unit_price > 0 AND total_price > 0, false)) AS positive_price_violations,
       count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) AS positive_quantity_violations,
       count(*) FILTER (WHERE NOT coalesce(unit_price > 0 AND total_price > 0, false)) = 0
           AND count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) = 0 AS accepted
FROM order_history_append GROUP BY CAST(ingestion_timestamp AS DATE)
