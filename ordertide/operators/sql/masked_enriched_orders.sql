-- Enriched orders with letters and digits of the customer id masked.
SELECT * REPLACE (regexp_replace(regexp_replace(regexp_replace(customer_id, '[A-Z]', 'X', 'g'),
                                                '[a-z]', 'x', 'g'), '[0-9]', 'n', 'g') AS customer_id)
FROM customer_enrichment
