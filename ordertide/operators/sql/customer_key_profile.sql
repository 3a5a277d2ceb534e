-- Records per customer key in the landed feed.
SELECT customer_id, count(*) AS row_count FROM order_landing GROUP BY customer_id
