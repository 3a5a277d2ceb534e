-- Summary statistics of totals and quantities.
SELECT count(*) AS total_records, avg(total_price) AS avg_price, stddev_samp(total_price) AS stddev_price,
       min(total_price) AS min_price, max(total_price) AS max_price,
       avg(quantity) AS avg_quantity, stddev_samp(quantity) AS stddev_quantity
FROM silver_orders
