-- Mean of the twelve weeks before November 2024 times the weekday's share, per region and day.
WITH s AS (
    SELECT region, event_date, event_date >= DATE '2024-11-01' - 84 AS recent FROM silver_orders WHERE event_date < DATE '2024-11-01'
), level AS (
    SELECT region, count(*) FILTER (recent) AS n, least(84, DATE '2024-11-01' - min(event_date)) AS days FROM s GROUP BY region
), ahead AS (SELECT DATE '2024-11-01' + CAST(unnest(range(28)) AS INTEGER) AS d)
SELECT region, d AS event_date,
       n / days * 7 * ((SELECT count(*) FROM s WHERE recent AND s.region = level.region AND dayofweek(s.event_date) = dayofweek(d)) + 20) / (n + 140)
           AS forecast_orders
FROM level, ahead
