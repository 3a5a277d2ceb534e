-- Orders outside mean ± 3 sd of the total (floored at 0), or with quantity or price <= 0.
WITH s AS (SELECT avg(total_price) AS m, stddev_samp(total_price) AS sd FROM silver_orders)
SELECT o.* FROM silver_orders o, s
WHERE coalesce(o.total_price > s.m + 3 * s.sd, false)
   OR coalesce(o.total_price < greatest(0.0, s.m - 3 * s.sd), false)
   OR o.quantity <= 0 OR o.unit_price <= 0
