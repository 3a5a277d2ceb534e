-- Revenue per day over all regions, oldest first.
SELECT event_date, sum(revenue) AS revenue FROM daily_revenue GROUP BY event_date ORDER BY event_date NULLS LAST
