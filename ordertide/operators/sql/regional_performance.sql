-- Revenue, orders, customers, units and order-value figures per region.
SELECT region, sum(total_price) AS total_revenue, count(*) AS total_orders,
       count(customer_id) AS unique_customers, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       avg(total_price) AS avg_order_value, max(total_price) AS max_single_order,
       CAST(count(*) AS DOUBLE) / nullif(count(customer_id), 0) AS avg_orders_per_customer,
       count(DISTINCT customer_id) AS distinct_customers,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS orders_per_distinct_customer
FROM silver_orders GROUP BY region
