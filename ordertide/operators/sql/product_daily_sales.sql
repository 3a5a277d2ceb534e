-- Revenue, units, orders and mean unit price per product, name and day.
SELECT product_id, product_name, event_date, sum(total_price) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS order_count, avg(unit_price) AS avg_unit_price
FROM silver_orders GROUP BY product_id, product_name, event_date
