-- Silver orders left-joined to the customer accounts, with attribute defaults.
SELECT s.order_id, s.customer_id, coalesce(c.customer_name, 'Unknown') AS customer_name,
       coalesce(c.email, 'unknown@unknown.com') AS email, coalesce(c.loyalty_tier, 'Standard') AS loyalty_tier,
       c.registration_date, coalesce(c.country, 'Unknown') AS country, coalesce(c.city, 'Unknown') AS city,
       s.product_id, s.product_name, s.quantity, s.unit_price, s.total_price, s.region,
       s.order_timestamp, s.event_date, s.ingestion_timestamp
FROM silver_orders s LEFT JOIN customer_accounts c ON s.customer_id = c.customer_id
