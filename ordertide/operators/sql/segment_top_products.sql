-- Ten best products per region and the loyalty tier that the customer lookup gives.
WITH sold AS (
    SELECT s.region, l.loyalty_tier, s.product_id, s.product_name, sum(s.total_price) AS revenue,
           CAST(sum(s.quantity) AS BIGINT) AS units_sold, count(*) AS order_count
    FROM silver_orders s JOIN customer_lookup_build l ON s.customer_id = l.customer_id GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY region, loyalty_tier
                                  ORDER BY round(revenue, 2) DESC, product_id, product_name) AS INTEGER) AS segment_rank
FROM sold QUALIFY segment_rank <= 10
