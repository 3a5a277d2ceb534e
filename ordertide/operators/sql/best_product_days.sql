-- The 20 highest-revenue product-days of the top products table.
SELECT product_id, product_name, revenue, units_sold, order_count FROM top_products_daily
ORDER BY round(CAST(revenue AS DECIMAL(38,6)), 2) DESC, event_date NULLS LAST, product_id, product_name LIMIT 20
