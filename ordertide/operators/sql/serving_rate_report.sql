-- Requests and tokens per minute and endpoint against limits of 60 requests and 100000 tokens.
WITH r AS (
    SELECT endpoint, request_id, epoch_us(min(requested_at)) // 60000000 AS minute FROM serving_requests GROUP BY endpoint, request_id
), t AS (SELECT request_id, sum(coalesce(token_count, 0)) AS tokens FROM model_interactions GROUP BY request_id),
m AS (
    SELECT endpoint, minute, count(*) AS requests, CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens
    FROM r LEFT JOIN t ON r.request_id = t.request_id GROUP BY endpoint, minute
)
SELECT endpoint, CAST(sum(requests) AS BIGINT) AS request_count,
       sum(requests) / (max(minute) - min(minute) + 1) AS requests_per_minute,
       max(requests) FILTER (WHERE minute IS NOT NULL) AS peak_requests_per_minute,
       max(tokens) FILTER (WHERE minute IS NOT NULL) AS peak_tokens_per_minute,
       count(*) FILTER (WHERE minute IS NOT NULL AND requests > 60) AS minutes_over_request_limit,
       count(*) FILTER (WHERE minute IS NOT NULL AND tokens > 100000) AS minutes_over_token_limit
FROM m GROUP BY endpoint
