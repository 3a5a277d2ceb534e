-- Each day's report is computed anew from the records landed by its end, and compared with the report from all records.
WITH filled AS (
    SELECT coalesce(order_id, 'UNKNOWN') AS order_id, coalesce(region, 'Unknown Region') AS region, event_date,
           coalesce(quantity, 0) * coalesce(unit_price, 0.0) AS total, CAST(ingestion_timestamp AS DATE) AS landed,
           row_number() OVER (ORDER BY ingestion_timestamp NULLS FIRST, order_timestamp NULLS FIRST, coalesce(customer_id, 'UNKNOWN'),
                              coalesce(product_id, 'UNKNOWN'), coalesce(product_name, 'Unknown Product'), coalesce(quantity, 0),
                              coalesce(unit_price, 0.0), coalesce(total_price, 0.0), coalesce(region, 'Unknown Region')) AS age
    FROM bronze_orders
), days AS (SELECT DISTINCT event_date AS d FROM filled WHERE event_date IS NOT NULL),
first_report AS (
    SELECT region, d, sum(total) AS revenue, count(*) AS n
    FROM (SELECT d, order_id, max_by(region, age) AS region, max(age) AS age, max_by(total, age) AS total,
                 arg_max_null(event_date, age) AS event_date
          FROM days JOIN filled ON landed <= d GROUP BY d, order_id)
    WHERE event_date = d GROUP BY region, d
), final_report AS (
    SELECT region, event_date AS d, sum(total) AS revenue, count(*) AS n
    FROM (SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY age DESC) = 1)
    WHERE event_date IS NOT NULL GROUP BY region, event_date
)
SELECT region, d AS event_date, coalesce(a.revenue, 0) AS first_revenue, coalesce(a.n, 0) AS first_order_count,
       coalesce(b.revenue, 0) AS final_revenue, coalesce(b.n, 0) AS final_order_count,
       CASE WHEN b.revenue >= 0.01 THEN 100 * coalesce(a.revenue, 0) / b.revenue END AS first_share_pct,
       coalesce(a.n, 0) <> coalesce(b.n, 0) OR abs(coalesce(a.revenue, 0) - coalesce(b.revenue, 0)) > 0.005 AS restated
FROM first_report a FULL JOIN final_report b USING (region, d)
