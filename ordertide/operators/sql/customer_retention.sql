-- Monthly cohorts: customers active in each month since their first order, with revenue.
WITH s AS (
    SELECT customer_id, CAST(date_trunc('month', event_date) AS DATE) AS m, total_price FROM silver_orders WHERE event_date IS NOT NULL
), won AS (SELECT customer_id, min(m) AS c FROM s GROUP BY customer_id),
cohort AS (SELECT c, count(*) AS size FROM won GROUP BY c),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM s), (SELECT max(m) FROM s), INTERVAL 1 MONTH)) AS DATE) AS m),
active AS (SELECT c, m, count(DISTINCT customer_id) AS n, sum(total_price) AS revenue FROM s JOIN won USING (customer_id) GROUP BY c, m)
SELECT cohort.c AS cohort_month, CAST(date_diff('month', cohort.c, months.m) AS INTEGER) AS month_number, size AS cohort_size,
       coalesce(n, 0) AS active_customers, 100.0 * coalesce(n, 0) / size AS retention_pct, coalesce(revenue, 0) AS revenue
FROM cohort JOIN months ON months.m >= cohort.c LEFT JOIN active ON active.c = cohort.c AND active.m = months.m
