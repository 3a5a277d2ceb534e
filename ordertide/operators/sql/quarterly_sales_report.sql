-- Sales per region and quarter and in total, with growth against the quarter and the year before.
WITH s AS (
    SELECT *, CAST(date_trunc('quarter', event_date) AS DATE) AS q FROM silver_orders WHERE event_date IS NOT NULL
), sales AS (
    SELECT region, q, sum(total_price) AS revenue, count(*) AS order_count, avg(total_price) AS avg_order_value FROM s GROUP BY region, q
    UNION ALL SELECT NULL, q, sum(total_price), count(*), avg(total_price) FROM s GROUP BY q
), firsts AS (
    SELECT region, customer_id, min(q) AS q FROM s GROUP BY region, customer_id
    UNION ALL SELECT NULL, customer_id, min(q) FROM s GROUP BY customer_id
), new AS (SELECT region, q, count(*) AS n FROM firsts GROUP BY region, q)
SELECT a.region, a.q AS quarter_start, a.revenue, a.order_count, a.avg_order_value, coalesce(n.n, 0) AS new_customers,
       CASE WHEN y.revenue >= 0.01 THEN 100 * (a.revenue / y.revenue - 1) END AS growth_yoy_pct,
       CASE WHEN p.revenue >= 0.01 THEN 100 * (a.revenue / p.revenue - 1) END AS growth_qoq_pct
FROM sales a
LEFT JOIN new n ON n.region IS NOT DISTINCT FROM a.region AND n.q = a.q
LEFT JOIN sales y ON y.region IS NOT DISTINCT FROM a.region AND y.q = a.q - INTERVAL 1 YEAR
LEFT JOIN sales p ON p.region IS NOT DISTINCT FROM a.region AND p.q = a.q - INTERVAL 3 MONTH
