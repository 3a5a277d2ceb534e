-- One row per customer of the accounts or the orders: current account, value, last order and best product.
WITH account AS (
    SELECT * FROM customer_accounts WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST,
        email DESC NULLS LAST, loyalty_tier DESC NULLS LAST, registration_date DESC NULLS LAST, country DESC NULLS LAST,
        city DESC NULLS LAST) = 1
), history AS (
    SELECT customer_id, sum(total_price) AS lifetime_value, count(*) AS total_orders, max(event_date) AS last_order_date
    FROM silver_orders GROUP BY customer_id
), best AS (
    SELECT customer_id, product_id FROM silver_orders GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(sum(total_price), 2) DESC, product_id) = 1
)
SELECT coalesce(a.customer_id, h.customer_id) AS customer_id, a.customer_id IS NOT NULL AS has_account,
       coalesce(a.customer_name, 'Unknown') AS customer_name, coalesce(a.email, 'unknown@unknown.com') AS email,
       coalesce(a.loyalty_tier, 'Standard') AS loyalty_tier, a.registration_date, coalesce(a.country, 'Unknown') AS country,
       coalesce(a.city, 'Unknown') AS city, coalesce(h.lifetime_value, 0.0) AS lifetime_value,
       coalesce(h.total_orders, 0) AS total_orders, h.last_order_date, b.product_id AS top_product_id
FROM account a FULL JOIN history h ON a.customer_id = h.customer_id LEFT JOIN best b ON b.customer_id = h.customer_id
