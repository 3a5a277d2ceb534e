-- Headline sums over the regional table.
SELECT sum(total_revenue) AS total_revenue, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(unique_customers) AS BIGINT) AS unique_customers
FROM regional_performance
