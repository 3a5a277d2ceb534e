-- All-time value and order count per customer.
SELECT customer_id, sum(total_price) AS lifetime_value, count(*) AS order_count
FROM silver_orders GROUP BY customer_id
