-- Orders landed in more than one version: versions, replayed copies, first/last landing and totals.
WITH v AS (
    SELECT order_id, count(DISTINCT record_no) AS versions, count(*) AS n,
           min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at, max(landed_at) AT TIME ZONE 'UTC' AS last_landed_at,
           arg_min_null(total_price, (landed_at, record_no)) AS first_total,
           arg_max_null(total_price, (landed_at, record_no)) AS last_total
    FROM order_landing WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, versions, n - versions AS replayed_copies, first_landed_at, last_landed_at,
       first_total, last_total, last_total - first_total AS total_change
FROM v WHERE versions > 1
