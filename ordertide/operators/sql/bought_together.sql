-- Per product the ten with the largest share of common customers, at least five of them.
WITH b AS (
    SELECT DISTINCT customer_id, product_id FROM silver_orders WHERE customer_id <> 'UNKNOWN' AND product_id <> 'UNKNOWN'
), n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
pairs AS (
    SELECT x.product_id, y.product_id AS partner_id, count(*) AS shared_customers
    FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
    GROUP BY ALL HAVING count(*) >= 5
), scored AS (
    SELECT p.*, shared_customers / (a.buyers + c.buyers - shared_customers) AS similarity
    FROM pairs p JOIN n a ON a.product_id = p.product_id JOIN n c ON c.product_id = p.partner_id
)
SELECT product_id, partner_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, shared_customers DESC, partner_id) AS INTEGER) AS partner_rank,
       shared_customers, similarity
FROM scored QUALIFY partner_rank <= 10
