-- Lifetime value, orders, units and tenure per customer and region.
SELECT customer_id, region, sum(total_price) AS lifetime_value, count(*) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units_purchased, avg(total_price) AS avg_order_value,
       min(event_date) AS first_order_date, max(event_date) AS last_order_date,
       CAST(datediff('day', min(event_date), max(event_date)) AS INTEGER) AS days_as_customer,
       count(*) / (datediff('day', min(event_date), max(event_date)) / 30.0 + 1.0) AS orders_per_month
FROM silver_orders GROUP BY customer_id, region
