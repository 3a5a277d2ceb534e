-- Violations of the two order constraints; NULL counts as a violation.
SELECT 'positive_price' AS constraint_name,
       count(*) FILTER (WHERE NOT coalesce(unit_price > 0 AND total_price > 0, false)) AS violations
FROM silver_orders
UNION ALL
SELECT 'positive_quantity', count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) FROM silver_orders
