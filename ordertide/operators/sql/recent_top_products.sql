-- The first 300 top-product rows, newest day first, then revenue.
SELECT product_name, revenue, units_sold, order_count, event_date FROM top_products_daily
ORDER BY event_date DESC NULLS LAST, round(CAST(revenue AS DECIMAL(38,6)), 2) DESC, product_id, product_name LIMIT 300
