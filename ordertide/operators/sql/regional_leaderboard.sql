-- Regions by revenue, highest first.
SELECT region, total_revenue, total_orders, unique_customers, total_units_sold, avg_order_value
FROM regional_performance ORDER BY total_revenue DESC, region
