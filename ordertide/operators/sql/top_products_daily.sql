-- Product-days with a dense daily revenue rank (at cents) of at most 10.
SELECT * FROM (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY event_date
                                      ORDER BY round(CAST(revenue AS DECIMAL(38,6)), 2) DESC) AS INTEGER) AS daily_rank
    FROM product_daily_sales) WHERE daily_rank <= 10
