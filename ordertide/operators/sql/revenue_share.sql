-- Each region's percentage of all revenue.
SELECT region, total_revenue,
       100.0 * total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_pct
FROM regional_performance
