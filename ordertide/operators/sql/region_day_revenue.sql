-- Revenue and order count per region and day, newest day first.
SELECT region, event_date, sum(total_price) AS revenue, count(*) AS order_count
FROM silver_orders GROUP BY region, event_date
ORDER BY event_date DESC NULLS LAST, region
