-- The 20 customer-region rows with the highest lifetime value.
SELECT customer_id, lifetime_value, total_orders, total_units_purchased, avg_order_value FROM customer_ltv
ORDER BY round(CAST(lifetime_value AS DECIMAL(38,6)), 2) DESC, customer_id, region LIMIT 20
