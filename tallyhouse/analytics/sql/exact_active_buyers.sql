-- The figures that the daily sketches estimate.
-- uses: purchases
SELECT day AS order_day,
       count(*) FILTER (order_date = day) AS orders,
       count(DISTINCT customer_id) FILTER (order_date > day - 30) AS buyers_30,
       count(DISTINCT customer_id) FILTER (order_date > day - 90) AS buyers_90,
       count(DISTINCT customer_id) AS buyers_365
FROM (SELECT DISTINCT order_date AS day FROM purchases) JOIN purchases ON order_date BETWEEN day - 364 AND day
GROUP BY day
