-- The ten products with the highest all-time revenue.
SELECT product_id, product_name, sum(total_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM silver_orders GROUP BY product_id, product_name
ORDER BY round(CAST(sum(total_price) AS DECIMAL(38,6)), 2) DESC, product_id, product_name LIMIT 10
