-- Daily revenue of the silver orders that all messages together give.
SELECT region, event_date, sum(total_price) AS revenue, count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold, avg(total_price) AS avg_order_value,
       max(total_price) AS max_order_value, min(total_price) AS min_order_value
FROM silver_stream_upsert GROUP BY region, event_date
