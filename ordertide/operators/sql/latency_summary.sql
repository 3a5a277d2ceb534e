-- Totals, success rate and latency of successful serving requests.
SELECT count(*) AS total_requests, count(*) FILTER (WHERE status = 'success') AS successful_requests,
       100.0 * count(*) FILTER (WHERE status = 'success') / nullif(count(*), 0) AS success_rate,
       avg(latency) FILTER (WHERE status = 'success') AS avg_latency,
       min(latency) FILTER (WHERE status = 'success') AS min_latency,
       max(latency) FILTER (WHERE status = 'success') AS max_latency
FROM serving_requests
