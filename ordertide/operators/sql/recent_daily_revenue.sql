-- The newest 30 daily revenue rows.
SELECT region, event_date, revenue, order_count FROM daily_revenue
ORDER BY event_date DESC NULLS LAST, region LIMIT 30
