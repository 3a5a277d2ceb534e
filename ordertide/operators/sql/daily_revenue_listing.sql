-- Daily revenue listed newest day first, then region.
SELECT event_date, region, revenue, order_count, total_units_sold, avg_order_value
FROM daily_revenue ORDER BY event_date DESC NULLS LAST, region
