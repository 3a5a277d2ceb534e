-- Trailing 90-day revenue and orders per customer on each order day.
WITH d AS (
    SELECT customer_id, event_date, sum(total_price) AS rev, count(*) AS n
    FROM silver_orders WHERE event_date IS NOT NULL GROUP BY customer_id, event_date)
SELECT a.customer_id, a.event_date, sum(b.rev) AS revenue_90d, CAST(sum(b.n) AS BIGINT) AS orders_90d
FROM d a JOIN d b ON a.customer_id = b.customer_id
     AND b.event_date BETWEEN a.event_date - INTERVAL 90 DAY AND a.event_date
GROUP BY a.customer_id, a.event_date
