-- Customer keys with more than twice the mean records per key.
WITH p AS (SELECT customer_id, count(*) AS row_count FROM order_landing GROUP BY customer_id)
SELECT customer_id, row_count, row_count / (SELECT avg(row_count) FROM p) AS ratio
FROM p WHERE row_count > 2 * (SELECT avg(row_count) FROM p)
