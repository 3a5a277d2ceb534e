-- The ten products that moved each region's revenue most against the month before.
WITH s AS (
    SELECT region, product_id, CAST(date_trunc('month', event_date) AS DATE) AS m, sum(total_price) AS revenue
    FROM silver_orders WHERE event_date IS NOT NULL GROUP BY ALL
), r AS (SELECT region, m, sum(revenue) AS revenue FROM s GROUP BY ALL),
months AS (
    SELECT a.region, a.m, b.m AS before, a.revenue - b.revenue AS region_change
    FROM r a JOIN r b ON a.region = b.region AND b.m = a.m - INTERVAL 1 MONTH
), moved AS (
    SELECT months.region, months.m AS month, product_id, region_change,
           coalesce(sum(revenue) FILTER (s.m = months.m), 0) AS revenue,
           coalesce(sum(revenue) FILTER (s.m = months.before), 0) AS previous_revenue
    FROM months JOIN s ON s.region = months.region AND s.m IN (months.m, months.before) GROUP BY ALL
)
SELECT region, month,
       CAST(row_number() OVER (PARTITION BY region, month
                               ORDER BY abs(CAST(revenue - previous_revenue AS DECIMAL(38, 2))) DESC, product_id) AS INTEGER) AS driver_rank,
       product_id, revenue, previous_revenue, revenue - previous_revenue AS change, region_change
FROM moved WHERE CAST(revenue - previous_revenue AS DECIMAL(38, 2)) <> 0
QUALIFY driver_rank <= 10
